WITH pairs AS (
    SELECT sku, keyword, here.day, here.day - other.day AS age, other.clicks, other.orders,
           CASE WHEN isfinite(other.rank) AND other.rank > 0 THEN other.rank END AS rank
    FROM search_history AS here JOIN search_history AS other USING (sku, keyword)
    WHERE age BETWEEN 0 AND 3
)
SELECT sku, keyword, day,
       coalesce(sum(clicks) FILTER (age < 2), 0)::BIGINT AS clicks_current,
       coalesce(sum(clicks) FILTER (age >= 2), 0)::BIGINT AS clicks_past,
       coalesce(sum(orders) FILTER (age < 2), 0)::BIGINT AS orders_current,
       coalesce(sum(orders) FILTER (age >= 2), 0)::BIGINT AS orders_past,
       avg(rank) FILTER (age < 2) AS rank_current, avg(rank) FILTER (age >= 2) AS rank_past,
       (count(*) FILTER (age >= 2))::INT AS past_days,
       CASE WHEN clicks_past > 0 THEN (clicks_current - clicks_past) / clicks_past END AS clicks_growth
FROM pairs
GROUP BY sku, keyword, day
