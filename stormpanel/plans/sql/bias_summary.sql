-- Over- versus under-predictions of the weekday-mean forecast, with the worst month and store by MAE.
WITH {panel_ctes},
{seasonal_ctes},
r AS (SELECT store_id, month(invoice_date) AS m, pred - actual AS e FROM seasonal WHERE actual IS NOT NULL),
wm AS (SELECT m FROM r GROUP BY m ORDER BY avg(abs(e)) DESC, m LIMIT 1),
ws AS (SELECT store_id FROM r GROUP BY store_id ORDER BY avg(abs(e)) DESC, store_id LIMIT 1)
SELECT CASE WHEN e > 0 THEN 'over' ELSE 'under' END AS side, CAST(count(*) AS BIGINT) AS n, avg(e) AS mean_error,
       avg(abs(e)) AS mean_abs_error, CAST((SELECT m FROM wm) AS INTEGER) AS worst_month,
       (SELECT store_id FROM ws) AS worst_store
FROM r GROUP BY 1
