SELECT run_id, page_no, item_no, offer_id, product_id,
       printf('{"prices":[{"min_price":"%s","price":"%s","offer_id":%s,"product_id":%d}]}',
              min_price::TEXT, price::TEXT, to_json(offer_id)::TEXT, product_id) AS payload
FROM price_item_extract
WHERE side = 'before'
  AND offer_id IS NOT NULL AND product_id IS NOT NULL AND min_price IS NOT NULL AND price IS NOT NULL
