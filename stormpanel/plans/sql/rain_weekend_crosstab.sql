-- Mean daily oil changes by weekend versus weekday and rain versus dry.
WITH {panel_ctes}
SELECT CASE WHEN isodow(invoice_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       avg(CASE WHEN NOT (prcp > 0) THEN oc_count END) AS mean_oc_dry,
       avg(CASE WHEN prcp > 0 THEN oc_count END) AS mean_oc_rain
FROM panel WHERE oc_count IS NOT NULL GROUP BY 1
