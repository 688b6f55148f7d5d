WITH points AS (
    SELECT day, campaign_id, measure,
           least(greatest(epoch_us(api_received_at) - epoch_us(day), 1000000), 86400000000) AS moment,
           sum(sum(amount)) OVER (PARTITION BY day, campaign_id, measure ORDER BY moment) AS total
    FROM (SELECT *, unnest(['views', 'kopecks']) AS measure,
                 unnest([coalesce(views, 0), (coalesce(spent, 0)::DECIMAL(28, 2) * 100)::BIGINT]) AS amount
          FROM ad_ledger)
    GROUP BY day, campaign_id, measure, moment
), neighbours AS (
    SELECT day, campaign_id, measure, mark,
           coalesce(max(moment) FILTER (moment <= mark), 0) AS t0,
           coalesce(arg_max(total, moment) FILTER (moment <= mark), 0)::HUGEINT AS v0,
           min(moment) FILTER (moment > mark) AS t1,
           (arg_min(total, moment) FILTER (moment > mark))::HUGEINT AS v1
    FROM (SELECT *, unnest(range(25)) * 3600000000 AS mark FROM points)
    GROUP BY day, campaign_id, measure, mark
), levels AS (
    SELECT *, (v1 - v0) * (mark - t0) AS rise,
           v0 + coalesce(rise // (t1 - t0) - (rise % (t1 - t0) < 0)::INT, 0) AS level
    FROM neighbours
), gains AS (
    SELECT *, lead(level) OVER (PARTITION BY day, campaign_id, measure ORDER BY mark) - level AS gain FROM levels
)
SELECT day, campaign_id, (mark // 3600000000)::INT AS hour_of_day,
       (sum(gain) FILTER (measure = 'views'))::BIGINT AS views,
       ((sum(gain) FILTER (measure = 'kopecks'))::DECIMAL(26) * 0.01)::DECIMAL(28, 2) AS spent
FROM gains
WHERE gain IS NOT NULL
GROUP BY day, campaign_id, mark
