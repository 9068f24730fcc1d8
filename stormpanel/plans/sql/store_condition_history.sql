-- Per store and overlapping weather condition on normal-demand days: days, mean and % against calm days.
WITH {panel_ctes},
{history_ctes}
SELECT * FROM history
