SELECT * EXCLUDE (open_to_cart) FROM latest_search_items
UNION ALL
SELECT * FROM search_history ANTI JOIN latest_search_items USING (sku, keyword, day)
