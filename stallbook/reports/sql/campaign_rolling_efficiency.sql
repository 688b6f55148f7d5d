WITH pairs AS (
    SELECT campaign_id, here.day, here.day - other.day AS age, other.spent, other.revenue
    FROM campaign_day_totals AS here JOIN campaign_day_totals AS other USING (campaign_id)
    WHERE age BETWEEN 0 AND 13
)
SELECT campaign_id, day, (count(*) FILTER (age < 7))::INT AS active_days,
       sum(if(age < 7, spent, 0))::DECIMAL(28, 2) AS spent_7d,
       sum(if(age < 7, revenue, 0))::DECIMAL(28, 2) AS revenue_7d,
       sum(if(age >= 7, spent, 0))::DECIMAL(28, 2) AS spent_prior_7d,
       sum(if(age >= 7, revenue, 0))::DECIMAL(28, 2) AS revenue_prior_7d,
       CASE WHEN revenue_7d > 0 THEN spent_7d::DOUBLE / revenue_7d::DOUBLE END AS cost_share_7d,
       CASE WHEN revenue_prior_7d > 0 THEN spent_prior_7d::DOUBLE / revenue_prior_7d::DOUBLE END
           AS cost_share_prior_7d
FROM pairs
GROUP BY campaign_id, day
