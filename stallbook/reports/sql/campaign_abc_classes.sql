WITH campaigns AS (
    SELECT campaign_id, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(spent)::DECIMAL(28, 2) AS spent
    FROM campaign_day_totals
    GROUP BY campaign_id
), ranked AS (
    SELECT *, greatest(revenue, 0) AS own, row_number() OVER best_first AS revenue_rank,
           sum(own) OVER best_first AS so_far, sum(own) OVER () AS overall
    FROM campaigns
    WINDOW best_first AS (ORDER BY revenue DESC, campaign_id)
)
SELECT campaign_id, revenue, spent, revenue_rank, so_far::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
       CASE WHEN so_far - own < overall * 0.80 THEN 'A' WHEN so_far - own < overall * 0.95 THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
