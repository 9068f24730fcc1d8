-- Calendar days since each store's last strictly earlier heavy-rain and heavy-snow day.
WITH {panel_ctes}
SELECT store_id, invoice_date,
  CAST(invoice_date - max(CASE WHEN has_heavy_rain = 1 THEN invoice_date END)
       OVER (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER)
       AS days_since_heavy_rain,
  CAST(invoice_date - max(CASE WHEN has_heavy_snow = 1 THEN invoice_date END)
       OVER (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER)
       AS days_since_heavy_snow
FROM panel
