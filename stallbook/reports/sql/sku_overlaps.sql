-- Every ordered pair of different SKUs that share a phrase.
WITH sets AS (
    SELECT sku, keyword, count(*) OVER (PARTITION BY sku) AS size FROM search_history GROUP BY sku, keyword
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS shared_phrases, a.size + b.size - count(*) AS all_phrases,
       shared_phrases / all_phrases AS jaccard
FROM sets AS a JOIN sets AS b USING (keyword)
WHERE a.sku <> b.sku
GROUP BY a.sku, b.sku, a.size, b.size
