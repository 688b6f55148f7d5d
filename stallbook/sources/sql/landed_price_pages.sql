-- The first usable response of each price page.
SELECT *, replace(endpoint, 'prices_', '') AS side, request_no AS page_no
FROM parsed_responses
WHERE endpoint IN ('prices_before', 'prices_after') AND outcome = 'usable'
QUALIFY row_number() OVER (PARTITION BY run_id, endpoint, request_no ORDER BY attempt, response_id) = 1
