WITH latest AS (
    SELECT *
    FROM price_readings
    WHERE product_id IS NOT NULL AND response_id IN (SELECT response_id FROM landed_price_pages)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
)
SELECT product_id, account_id, offer_id, fetched_at, min_price, price,
       CASE WHEN coalesce(min_price, 0) <= 0 THEN 'no_minimum' WHEN price < min_price THEN 'below_minimum' END
           AS problem,
       if(problem = 'below_minimum', min_price - price, NULL)::DECIMAL(18, 2) AS shortfall
FROM latest
WHERE problem IS NOT NULL
