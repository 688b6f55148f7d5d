-- Campaign snapshots beside their response's columns.
WITH numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(item ->> '$.dates[0]', '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(item ->> '$.dates[0]' AS DATE) END AS first_date,
           [CASE WHEN json_type(item, key) IS NULL THEN 0
                 WHEN json_type(item, key) LIKE '%BIGINT' THEN TRY_CAST(item ->> key AS BIGINT) END
            FOR key IN ['$.views', '$.clicks', '$.advertId', '$.atbs', '$.shks']] AS counts,
           [CASE WHEN json_type(item, key) IS NULL THEN 0
                 WHEN json_type(item, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN TRY_CAST(item ->> key AS DECIMAL(18, 2)) END
            FOR key IN ['$.sum', '$.sum_price']] AS money,
           CASE WHEN first_date IS NULL THEN 'bad_day'
                WHEN list_count(counts) + list_count(money) < 7 THEN 'bad_number' END AS error
    FROM response_items
    WHERE endpoint = 'ad_stats'
)
SELECT run_id, fetched_at, response_id, item_no, first_date AS day,
       date_trunc('second', fetched_at + INTERVAL 3 HOUR) AS api_received_at,
       counts[1] AS views, counts[2] AS clicks, counts[3] AS campaign_id, money[1] AS spent,
       counts[4] AS baskets, counts[5] AS orders, money[2] AS revenue, error
FROM (SELECT * REPLACE (if(error IS NULL, first_date, NULL) AS first_date,
                        if(error IS NULL, counts, NULL) AS counts,
                        if(error IS NULL, money, NULL) AS money) FROM numbers)
