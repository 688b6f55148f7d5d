WITH loaded AS (
    SELECT DISTINCT sku, day FROM search_item_extract WHERE error IS NULL
), asked AS (
    SELECT unnest(asked_skus) AS sku, fetch_day - 1 AS day, outcome
    FROM parsed_responses
    WHERE endpoint = 'search_texts'
), unloaded AS (
    SELECT sku, day, if(bool_or(outcome = 'usable'), 'empty', 'failed') AS state
    FROM asked ANTI JOIN loaded USING (sku, day)
    GROUP BY sku, day
)
SELECT sku, bool_or(state = 'listed') AS in_catalog, count(*) FILTER (state = 'loaded') AS loaded_days,
       count(*) FILTER (state = 'empty') AS empty_days, count(*) FILTER (state = 'failed') AS failed_days,
       max(day) FILTER (state = 'loaded') AS last_loaded_day
FROM (SELECT * FROM unloaded
      UNION ALL SELECT *, 'loaded' FROM loaded
      UNION ALL SELECT number, NULL, 'listed' FROM catalog_skus)
WHERE sku IS NOT NULL
GROUP BY sku
