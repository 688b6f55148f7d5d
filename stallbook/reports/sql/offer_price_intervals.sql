WITH changes AS (
    SELECT sku_seller, day AS valid_from, my_price,
           lag(my_price) OVER (PARTITION BY sku_seller ORDER BY day) AS previous_price
    FROM offer_history
    QUALIFY my_price IS DISTINCT FROM previous_price
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY sku_seller ORDER BY valid_from) AS valid_to FROM changes
)
SELECT sku_seller, valid_from, valid_to, periods.my_price, previous_price, count(*) AS observed_days,
       min(price_in_display) AS lowest_display, max(price_in_display) AS highest_display
FROM periods JOIN offer_history USING (sku_seller)
WHERE day >= valid_from AND (day < valid_to OR valid_to IS NULL)
GROUP BY ALL
