-- Distinct requests per store, endpoint and hour of receipt.
SELECT store_id, endpoint, date_trunc('hour', received_at) AS hour_start, CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests
FROM forecast_requests GROUP BY 1, 2, 3
