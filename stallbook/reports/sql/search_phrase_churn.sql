WITH weekly AS (
    SELECT sku, keyword, date_trunc('week', day)::DATE AS week_start, coalesce(sum(clicks), 0) AS now
    FROM search_history
    GROUP BY ALL
)
SELECT sku, week_start, count(*) FILTER (earlier IS NULL) AS gained, count(now + earlier) AS kept,
       count(*) FILTER (now IS NULL) AS lost,
       sum(if(earlier IS NULL, now, 0))::BIGINT AS gained_clicks,
       sum(if(now IS NULL, earlier, 0))::BIGINT AS lost_clicks
FROM weekly
FULL JOIN (SELECT sku, keyword, week_start + 7 AS week_start, now AS earlier FROM weekly)
    USING (sku, keyword, week_start)
WHERE week_start > (SELECT min(week_start) FROM weekly) AND week_start <= (SELECT max(week_start) FROM weekly)
GROUP BY sku, week_start
