-- One row per distinct catalogue text that is an integer.
SELECT TRY_CAST(sku AS BIGINT) AS number
FROM (SELECT DISTINCT sku FROM sku_catalog)
WHERE regexp_full_match(sku, ' *[0-9]+ *') AND number IS NOT NULL
