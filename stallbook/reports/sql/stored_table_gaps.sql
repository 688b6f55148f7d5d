WITH present AS (
    SELECT 'ad_ledger' AS table_name, campaign_id::TEXT AS entity, day FROM ad_ledger
    UNION SELECT 'search_history', sku::TEXT, day FROM search_history
    UNION SELECT 'rating_history', sku, day FROM rating_history
    UNION SELECT 'position_history', category, day FROM position_history
    UNION SELECT 'offer_history', sku_seller, day FROM offer_history
), spans AS (
    SELECT table_name, entity, min(day) AS first_day, max(max(day)) OVER (PARTITION BY table_name) AS latest
    FROM present
    GROUP BY table_name, entity
), absent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY table_name, entity ORDER BY day))::INT AS gap
    FROM (SELECT *, unnest(generate_series(first_day, latest, INTERVAL 1 DAY))::DATE AS day FROM spans)
    ANTI JOIN present USING (table_name, entity, day)
)
SELECT table_name, entity, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
       bool_or(day = latest) AS still_open
FROM absent
GROUP BY table_name, entity, gap
