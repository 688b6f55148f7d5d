WITH calendar AS (
    SELECT sku_seller, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM offer_history
    GROUP BY sku_seller
)
SELECT calendar.*, seen.day AS observed_day, (calendar.day - seen.day)::INT AS stale_days,
       my_price, price_in_display, cofinancing,
       min(price_in_display) OVER (PARTITION BY calendar.sku_seller ORDER BY calendar.day
                                   RANGE INTERVAL 29 DAY PRECEDING) AS lowest_display_30d
FROM calendar ASOF JOIN offer_history AS seen ON seen.sku_seller = calendar.sku_seller AND seen.day <= calendar.day
