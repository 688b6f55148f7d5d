SELECT account_id, endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (outcome = 'bad_status') AS failures, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (coalesce(status, 504) = 504) AS timeouts, count(*) FILTER (attempt > 1) AS retries
FROM parsed_responses
GROUP BY ALL
