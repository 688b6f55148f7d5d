SELECT * FROM sku_overlaps WHERE sku_a < sku_b AND 2 * shared_phrases >= all_phrases
