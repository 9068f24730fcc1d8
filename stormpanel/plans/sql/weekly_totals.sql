-- Per answered weekly request: days answered and the sums of the daily rounded points and bounds.
WITH {panel_ctes},
{typical_ctes},
{history_ctes},
{effects_ctes},
{payload_ctes},
{outlook_ctes}
SELECT request_id, store_id, start_date, CAST(count(*) AS INTEGER) AS n_days, CAST(sum(predicted_oc) AS BIGINT) AS total_oc,
       CAST(sum(range_low) AS BIGINT) AS total_low, CAST(sum(range_high) AS BIGINT) AS total_high
FROM outlook GROUP BY request_id, store_id, start_date
