WITH placed AS (
    SELECT number, row_number() OVER (ORDER BY number) - 1 AS place, count(*) OVER () AS n FROM catalog_skus
)
SELECT place // ceil(n / ceil(n / 50))::BIGINT + 1 AS batch_no,
       count(*)::INT AS sku_count,
       list(number ORDER BY number) AS skus,
       '{"currentPeriod":{"start":"2025-03-16","end":"2025-03-17"},'
       || '"pastPeriod":{"start":"2025-03-14","end":"2025-03-15"},'
       || '"nmIds":[' || string_agg(number, ',' ORDER BY number) || '],"topOrderBy":"openToCart",'
       || '"orderBy":{"field":"avgPosition","mode":"asc"},"limit":30}' AS body
FROM placed
GROUP BY batch_no
