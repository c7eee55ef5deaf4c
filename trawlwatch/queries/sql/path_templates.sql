WITH masked AS (
    SELECT path, count(*) AS request_count, '/' || list_aggregate([
        if(regexp_full_match(segment, '[0-9]+|[0-9a-fA-F]{8,}'), '{id}', segment)
        FOR segment IN string_split(trim(path, '/'), '/')
    ], 'string_agg', '/') AS generic
    FROM request_events
    WHERE path IS NOT NULL
    GROUP BY path
)
SELECT path, CASE
    WHEN generic LIKE '/filter/%' THEN '/filter/{filter_expr}'
    WHEN generic LIKE '/m/filter/%' THEN '/m/filter/{filter_expr}'
    WHEN generic LIKE '/product/%' THEN '/product/{product_detail}'
    WHEN generic LIKE '/m/product/%' THEN '/m/product/{product_detail}'
    ELSE generic
END AS path_template, request_count
FROM masked
