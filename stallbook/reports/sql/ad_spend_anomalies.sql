-- Kopecks and their halves and quarters are exact as doubles.
WITH baselines AS (
    SELECT campaign_id, here.day, here.spent, (here.spent * 100)::DOUBLE AS kopecks,
           (earlier.spent * 100)::DOUBLE AS value, median(value) OVER (PARTITION BY campaign_id, here.day) AS middle
    FROM campaign_day_totals AS here JOIN campaign_day_totals AS earlier USING (campaign_id)
    WHERE here.day - earlier.day BETWEEN 1 AND 14 AND here.day < (SELECT max(day) FROM ad_ledger)
)
SELECT campaign_id, day, spent, middle / 100 AS median_spent, median(abs(value - middle)) / 100 AS typical_deviation,
       if(kopecks > middle, 'high', 'low') AS direction
FROM baselines
GROUP BY campaign_id, day, spent, kopecks, middle
HAVING count(*) >= 7 AND abs(kopecks - middle) > 5 * median(abs(value - middle))
