SELECT sku_a AS sku, sku_b AS neighbour_sku,
       (row_number() OVER (PARTITION BY sku_a ORDER BY jaccard DESC, sku_b))::INT AS neighbour_no, jaccard
FROM sku_overlaps
WHERE 5 * shared_phrases >= 2 * all_phrases
QUALIFY neighbour_no <= 5
