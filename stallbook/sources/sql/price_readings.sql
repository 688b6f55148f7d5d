-- The items of every usable price response, whether or not it is its page's first.
WITH checked AS (
    SELECT *,
           json_type(item, ['$.offer_id', '$.product_id', '$.price.min_price', '$.price.price']) AS kinds,
           CASE WHEN coalesce(list_count(kinds), 0) < 4 THEN 'missing_key'
                WHEN kinds[1] NOT IN ('NULL', 'VARCHAR') OR kinds[2] NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                     OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], kinds[3:]) THEN 'bad_value'
           END AS error,
           if(error IS NULL, item, NULL) AS good
    FROM response_items
    WHERE endpoint IN ('prices_before', 'prices_after')
)
SELECT response_id, account_id, fetched_at, run_id, replace(endpoint, 'prices_', '') AS side,
       request_no AS page_no, item_no, good ->> '$.offer_id' AS offer_id,
       (good ->> '$.product_id')::BIGINT AS product_id,
       (good ->> '$.price.min_price')::DECIMAL(18, 2) AS min_price,
       (good ->> '$.price.price')::DECIMAL(18, 2) AS price, error
FROM checked
