WITH rankings AS (
    SELECT DISTINCT category, day FROM position_history
), steps AS (
    SELECT category, here.day, max(earlier.day) AS previous_day
    FROM rankings AS here JOIN rankings AS earlier USING (category)
    WHERE earlier.day < here.day
    GROUP BY ALL
), sellers AS (
    SELECT category, steps.day, seller, previous_day,
           max(position) FILTER (h.day = steps.day) AS now, max(position) FILTER (h.day = previous_day) AS earlier,
           max(revenue) FILTER (h.day = steps.day) - max(revenue) FILTER (h.day = previous_day) AS revenue_change
    FROM steps JOIN position_history AS h USING (category)
    WHERE h.day IN (steps.day, previous_day)
    GROUP BY category, steps.day, seller, previous_day
)
SELECT category, day, seller, previous_day, now AS position, earlier AS previous_position,
       CASE WHEN earlier IS NULL THEN 'entered' WHEN now IS NULL THEN 'left'
            ELSE ['up', 'same', 'down'][sign(now::BIGINT - earlier) + 2] END AS movement,
       revenue_change
FROM sellers
