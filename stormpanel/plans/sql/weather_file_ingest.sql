-- Landed weather rows with the store id recovered from the file name and NaN turned into NULL.
SELECT coalesce(store_id, TRY_CAST(NULLIF(regexp_extract(source_file, 'store_(?:id=)?([0-9]+)', 1), '') AS BIGINT)) AS store_id,
       CAST(time AS DATE) AS weather_date,
       CASE WHEN isnan(tavg) THEN NULL ELSE tavg END AS tavg, CASE WHEN isnan(tmin) THEN NULL ELSE tmin END AS tmin,
       CASE WHEN isnan(tmax) THEN NULL ELSE tmax END AS tmax, CASE WHEN isnan(prcp) THEN NULL ELSE prcp END AS prcp,
       CASE WHEN isnan(snow) THEN NULL ELSE snow END AS snow, CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wspd,
       CASE WHEN isnan(wpgt) THEN NULL ELSE wpgt END AS wpgt, CASE WHEN isnan(wdir) THEN NULL ELSE wdir END AS wdir,
       CASE WHEN isnan(pres) THEN NULL ELSE pres END AS pres, CASE WHEN isnan(tsun) THEN NULL ELSE tsun END AS tsun,
       fetched_at, source_file
FROM store_weather
