-- Typical oil changes per store, weekday and month through the fallback chain down to 45.
WITH {panel_ctes},
{typical_ctes}
SELECT * FROM typical
