-- Each response once, with its outcome and, if it is usable, its items.
WITH documents AS (
    SELECT *,
           coalesce(status = 200 OR (status = 204 AND endpoint IN ('prices_before', 'prices_after')), false) AS ok,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM api_responses)
), arrays AS (
    SELECT *,
           json_extract(document, CASE WHEN endpoint IN ('campaign_list', 'ad_stats') THEN '$'
                                       WHEN endpoint = 'search_texts' THEN '$.data.items'
                                       WHEN endpoint IN ('prices_before', 'prices_after') THEN '$.items' END) AS found
    FROM documents
)
SELECT * EXCLUDE (body, found),
       (fetched_at + INTERVAL 3 HOUR)::DATE AS fetch_day,
       CASE WHEN NOT ok THEN 'bad_status'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(found) = 'ARRAY' THEN 'usable'
            ELSE 'wrong_shape' END AS outcome,
       CASE WHEN outcome = 'usable' THEN json_extract(found, '$[*]') END AS items
FROM arrays
