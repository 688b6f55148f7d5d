SELECT today.api_received_at, today.campaign_id, today.day, today.spent::DECIMAL(28, 2) AS spent_so_far,
       earlier.spent::DECIMAL(28, 2) AS spent_day_before, earlier.api_received_at AS compared_at,
       CASE WHEN earlier.spent > 0 THEN today.spent::DOUBLE / earlier.spent::DOUBLE END AS pace
FROM ledger_running_totals AS today
ASOF LEFT JOIN ledger_running_totals AS earlier
       ON earlier.campaign_id = today.campaign_id AND earlier.day = today.day - 1
      AND earlier.api_received_at <= today.api_received_at - INTERVAL 24 HOUR
