-- uses: attributable_requests
SELECT DISTINCT * FROM attributable_requests
