-- Network effect of fourteen overlapping weather conditions on clean, normalised store-days, with normal 95%
-- confidence intervals.
WITH {panel_ctes},
{effects_ctes}
SELECT * FROM effects
