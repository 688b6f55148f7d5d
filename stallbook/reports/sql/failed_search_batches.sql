SELECT run_id, request_no, last(fetch_day ORDER BY attempt, response_id) - 1 AS day,
       count(DISTINCT attempt)::INT AS attempts, last(status ORDER BY attempt, response_id) AS last_status,
       list_sort(list_distinct(flatten(list(coalesce(asked_skus, []))))) AS skipped_skus
FROM parsed_responses
WHERE endpoint = 'search_texts' AND attempt <= 3
GROUP BY run_id, request_no
HAVING bool_and(outcome <> 'usable')
