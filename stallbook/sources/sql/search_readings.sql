-- Search items beside their response's columns.
WITH checked AS (
    SELECT *,
           ['$.frequency', '$.avgPosition', '$.openCard', '$.addToCart', '$.orders', '$.visibility'] AS keys,
           [coalesce(json_type(item, key), 'OBJECT') = 'OBJECT'
            AND coalesce(json_type(item, key || '.current'), 'NULL')
                IN ('NULL', 'BIGINT', 'UBIGINT', if(key IN ('$.avgPosition', '$.visibility'), 'DOUBLE', ''))
            FOR key IN keys] AS sound,
           CASE WHEN (json_type(item, '$.nmId') LIKE '%BIGINT' AND json_type(item, '$.text') = 'VARCHAR') IS NOT TRUE
                THEN 'bad_key'
                WHEN NOT list_bool_and(sound) THEN 'bad_metric' END AS error,
           if(error IS NULL, item, NULL) AS good,
           [if(error IS NULL AND json_type(good, key || '.current') IS NULL, '0', good ->> (key || '.current'))
            FOR key IN keys] AS metrics
    FROM response_items
    WHERE endpoint = 'search_texts'
)
SELECT fetched_at, response_id, item_no, (good ->> '$.nmId')::BIGINT AS sku, good ->> '$.text' AS keyword,
       fetch_day - 1 AS day, metrics[1]::BIGINT AS frequency, metrics[2]::DOUBLE AS rank,
       metrics[3]::BIGINT AS clicks, metrics[4]::BIGINT AS baskets, metrics[5]::BIGINT AS orders,
       metrics[6]::DOUBLE AS visibility_in_search, error,
       CASE WHEN json_type(good, '$.openToCart') <> 'OBJECT' THEN NULL
            WHEN json_type(good, '$.openToCart.current') IS NULL THEN 0
            WHEN json_type(good, '$.openToCart.current') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (good ->> '$.openToCart.current')::DOUBLE END AS open_to_cart
FROM checked
