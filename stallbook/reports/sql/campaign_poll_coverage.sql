WITH asked AS (
    SELECT *,
           EXISTS (SELECT 1 FROM ad_readings WHERE run_id = plan.run_id AND campaign_id = plan.campaign_id) AS answered
    FROM ad_request_plan AS plan
)
SELECT day, campaign_id, count(DISTINCT run_id) AS asked_runs,
       count(DISTINCT run_id) FILTER (answered) AS answered_runs, asked_runs - answered_runs AS missed_runs,
       min(run_id) FILTER (NOT answered) AS first_missed_run
FROM asked
GROUP BY day, campaign_id
