-- Side-study single weather condition and prototype severe flag on un-imputed panel weather.
WITH {panel_ctes},
b AS (SELECT store_id, invoice_date, tavg, tmin, coalesce(prcp, 0) AS p, coalesce(snow, 0) AS s FROM joined)
SELECT store_id, invoice_date,
  CASE WHEN p >= 10 THEN 'Heavy Rain' WHEN s >= 5 THEN 'Heavy Snow' WHEN s > 0 THEN 'Any Snow' WHEN p > 0 THEN 'Light Rain'
       WHEN tavg <= 0 THEN 'Freezing (≤0°C)' WHEN tavg >= 27 AND tavg <= 35 THEN 'Hot (27–35°C)'
       WHEN tavg > 0 AND tavg <= 7 THEN 'Very Cold (0–7°C)' ELSE 'Clear / Mild (baseline)' END AS condition,
  CASE WHEN tmin <= -5 OR s >= 5 OR p >= 15 THEN 1 ELSE 0 END AS proto_severe
FROM b
