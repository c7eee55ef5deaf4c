-- uses: attributable_requests
WITH products AS (
    SELECT DISTINCT src_ip, event_time, sec,
        try_cast(regexp_extract(path, '^(/m)?/product/(\d{1,18})(/|$)', 2) AS BIGINT) AS product
    FROM attributable_requests
    WHERE product IS NOT NULL
), steps AS (
    SELECT *, product = lag(product) OVER walk + 1 AND sec - lag(sec) OVER walk <= 1800 AS continues
    FROM products
    WINDOW walk AS (PARTITION BY src_ip ORDER BY sec, product)
)
SELECT src_ip, min(event_time) AS start_time, min(product) AS first_product,
    max(event_time) AS end_time, max(product) AS last_product, count(*) AS walk_length
FROM (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY src_ip ORDER BY sec, product) AS walk
    FROM steps
)
GROUP BY src_ip, walk
HAVING walk_length >= 10
