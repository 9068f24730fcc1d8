-- The clean daily panel: deduplicated facts with store ids and imputed, flagged weather.
WITH {panel_ctes}
SELECT store_id, invoice_date, invoice_count, oc_count, fleet_oc_count, market_id, region_id, bay_count,
       tavg, tmin, tmax, prcp, snow, wspd, severity
FROM panel
