WITH paths AS (
    SELECT path, count(*) AS request_count,
        translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM request_events
    WHERE path IS NOT NULL
    GROUP BY path
)
SELECT path,
    CASE
        WHEN folded IN ('/robots.txt', '/sitemap.xml') THEN 'special'
        WHEN folded LIKE '/api/%' THEN 'api'
        WHEN regexp_matches(folded, '^/(image|images|img)/') THEN 'image'
        WHEN regexp_matches(folded, '^/(static|assets|fonts)/') THEN 'asset'
        WHEN regexp_matches(folded, '\.(jpg|jpeg|png|gif|webp|svg|bmp|ico)$') THEN 'image'
        WHEN folded LIKE '%.js' THEN 'js'
        WHEN folded LIKE '%.css' THEN 'css'
        WHEN regexp_matches(folded, '\.(woff|woff2|ttf|otf|eot)$') THEN 'font'
        ELSE 'html'
    END AS asset_type,
    asset_type NOT IN ('special', 'api', 'html') AS is_asset,
    asset_type = 'special' AS is_robots_request,
    request_count
FROM paths
