SELECT b.run_id, b.min_price, b.price, b.offer_id, b.product_id,
       a.min_price AS min_price_after, a.price AS price_after, a.offer_id AS offer_id_after,
       (b.min_price = a.min_price) IS TRUE AS equal_min_price, (b.price = a.price) IS TRUE AS equal_price
FROM price_item_extract AS b
LEFT JOIN price_item_extract AS a
       ON a.side = 'after' AND a.error IS NULL AND a.run_id = b.run_id
      AND a.offer_id IS NOT DISTINCT FROM b.offer_id AND a.product_id IS NOT DISTINCT FROM b.product_id
WHERE b.side = 'before' AND b.error IS NULL
