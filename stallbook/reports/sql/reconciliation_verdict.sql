SELECT run_id,
       (SELECT count(*) FROM price_item_extract WHERE run_id = runs.run_id AND side = 'before' AND error IS NULL)
           AS before_rows,
       (SELECT count(*) FROM price_item_extract WHERE run_id = runs.run_id AND side = 'after' AND error IS NULL)
           AS after_rows,
       count(equal_price) AS compared_rows,
       count(*) FILTER (NOT equal_min_price) AS min_price_mismatches,
       count(*) FILTER (NOT equal_price) AS price_mismatches,
       coalesce(bool_and(equal_min_price AND equal_price), true) AS all_equal
FROM (SELECT DISTINCT run_id FROM api_responses WHERE endpoint IN ('prices_before', 'prices_after')) AS runs
LEFT JOIN price_reconciliation USING (run_id)
GROUP BY run_id
