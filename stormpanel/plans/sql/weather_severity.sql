-- Production weather flags and the 0-4 severity score per panel day.
WITH {panel_ctes}
SELECT store_id, invoice_date, is_freezing, is_very_cold, is_cold, is_comfortable, is_hot, is_extreme_heat,
       has_rain, has_heavy_rain, has_snow, has_heavy_snow, has_high_wind, temp_range, severity
FROM panel
