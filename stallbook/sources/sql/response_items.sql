-- One row per item of each usable response.
SELECT * EXCLUDE (items, document, asked_skus), generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
FROM parsed_responses
