SELECT DISTINCT run_id, offer_id, product_id, b.min_price, b.price,
       a.min_price AS min_price_after, a.price AS price_after
FROM price_readings AS b JOIN price_readings AS a USING (run_id, offer_id, product_id)
WHERE b.side = 'before' AND a.side = 'after'
  AND a.fetched_at BETWEEN b.fetched_at - INTERVAL 24 HOUR AND b.fetched_at + INTERVAL 24 HOUR
  AND NOT coalesce(b.min_price = a.min_price AND b.price = a.price, false)
