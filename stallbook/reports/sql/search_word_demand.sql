WITH words AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(keyword)), '[\p{L}\p{Nd}]+'))) AS word
    FROM (SELECT *, row_number() OVER (PARTITION BY keyword, day ORDER BY coalesce(frequency, 0) DESC) = 1 AS is_peak
          FROM search_history)
)
SELECT word, count(DISTINCT keyword) AS phrases, count(DISTINCT sku) AS skus,
       coalesce(sum(frequency) FILTER (is_peak), 0)::BIGINT AS demand,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(orders), 0)::BIGINT AS orders
FROM words
GROUP BY word
