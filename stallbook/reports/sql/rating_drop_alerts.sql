WITH rated AS (SELECT * FROM rating_history WHERE NOT isnan(rating))
SELECT sku, here.day, here.rating, max(earlier.day) AS previous_day,
       last(earlier.rating ORDER BY earlier.day) AS previous_rating, max(earlier.rating) AS peak_rating,
       here.reviews_qty - last(earlier.reviews_qty ORDER BY earlier.day) AS new_reviews
FROM rated AS here JOIN rated AS earlier USING (sku)
WHERE earlier.day < here.day
GROUP BY sku, here.day, here.rating, here.reviews_qty
HAVING here.rating < previous_rating
