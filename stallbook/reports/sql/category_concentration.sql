WITH fractions AS (
    SELECT *,
           row_number() OVER (PARTITION BY category, day ORDER BY revenue DESC, position, seller) AS place,
           CASE WHEN sum(revenue) OVER ranking > 0 THEN revenue / sum(revenue) OVER ranking END AS fraction
    FROM position_history
    WINDOW ranking AS (PARTITION BY category, day)
)
SELECT category, day, count(*) AS sellers, sum(revenue)::BIGINT AS revenue, max(seller) FILTER (place = 1) AS leader,
       sum(fraction) FILTER (place <= 3) AS top3_fraction, sum(fraction * fraction) AS concentration
FROM fractions
GROUP BY category, day
