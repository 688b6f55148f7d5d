WITH RECURSIVE reached (sku, other) AS (
    SELECT sku, sku FROM search_history
    UNION
    SELECT sku, sku_b FROM reached JOIN sku_overlaps ON sku_a = other WHERE 2 * shared_phrases >= all_phrases
)
SELECT sku, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       coalesce(sum(orders) OVER (PARTITION BY cluster_id), 0)::BIGINT AS cluster_orders
FROM (SELECT sku, min(other) AS cluster_id FROM reached GROUP BY sku)
JOIN (SELECT sku, sum(orders) AS orders FROM search_history GROUP BY sku) USING (sku)
