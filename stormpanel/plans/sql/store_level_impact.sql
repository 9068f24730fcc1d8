-- Per side-study condition: mean over stores of each store's mean % against its clear days, with a normal CI.
WITH {panel_ctes},
{store_level_ctes}
SELECT * FROM store_level
