WITH snapshots AS (
    SELECT run_id, unnest(['before', 'after']) AS side
    FROM (SELECT DISTINCT run_id FROM api_responses WHERE endpoint IN ('prices_before', 'prices_after'))
), announced AS (
    SELECT run_id, side, (document ->> '$.total')::BIGINT AS total,
           greatest(1, ceil(total / 1000))::BIGINT AS expected_pages
    FROM landed_price_pages
    WHERE page_no = 1 AND json_type(document, '$.total') LIKE '%BIGINT'
)
SELECT run_id, side, total, expected_pages, count(page_no) AS landed_pages,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       expected_pages - count(*) FILTER (page_no BETWEEN 1 AND expected_pages) AS missing_pages,
       (missing_pages = 0) IS TRUE AS complete
FROM snapshots LEFT JOIN announced USING (run_id, side) LEFT JOIN landed_price_pages USING (run_id, side)
GROUP BY run_id, side, total, expected_pages
