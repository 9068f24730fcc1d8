-- Right-closed bins of temperature, wind and daily volume per panel day.
WITH {panel_ctes}
SELECT store_id, invoice_date,
  CASE WHEN tavg > -30 AND tavg <= 0 THEN '(-30, 0]' WHEN tavg > 0 AND tavg <= 10 THEN '(0, 10]'
       WHEN tavg > 10 AND tavg <= 20 THEN '(10, 20]' WHEN tavg > 20 AND tavg <= 30 THEN '(20, 30]'
       WHEN tavg > 30 AND tavg <= 50 THEN '(30, 50]' END AS temp_bin,
  CASE WHEN wspd > 0 AND wspd <= 5 THEN '(0, 5]' WHEN wspd > 5 AND wspd <= 15 THEN '(5, 15]'
       WHEN wspd > 15 AND wspd <= 30 THEN '(15, 30]' WHEN wspd > 30 AND wspd <= 100 THEN '(30, 100]' END AS wind_bin,
  CASE WHEN oc_count > 0 AND oc_count <= 10 THEN '(0, 10]' WHEN oc_count > 10 AND oc_count <= 30 THEN '(10, 30]'
       WHEN oc_count > 30 AND oc_count <= 60 THEN '(30, 60]' WHEN oc_count > 60 AND oc_count <= 100 THEN '(60, 100]'
       WHEN oc_count > 100 AND oc_count <= 200 THEN '(100, 200]' END AS volume_bin
FROM panel
