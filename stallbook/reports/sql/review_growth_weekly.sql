WITH counted AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start FROM rating_history WHERE reviews_qty IS NOT NULL
)
SELECT closing.sku, closing.week_start, closing.day AS closing_day, closing.reviews_qty, closing.rating,
       closing.reviews_qty - base.reviews_qty AS new_reviews, new_reviews / (closing.day - base.day) AS reviews_per_day
FROM (SELECT * FROM counted QUALIFY day = max(day) OVER (PARTITION BY sku, week_start)) AS closing
ASOF LEFT JOIN counted AS base ON base.sku = closing.sku AND base.day < closing.week_start
