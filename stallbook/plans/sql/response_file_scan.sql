SELECT response_id, endpoint, fetched_at, status, outcome, len(items)::INT AS item_count FROM parsed_responses
