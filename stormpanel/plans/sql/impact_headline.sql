-- The strongest harmful and helpful headline conditions of the store-level study.
WITH {panel_ctes},
{store_level_ctes},
y AS (SELECT * FROM store_level WHERE headline = 'YES'),
n AS (SELECT 'negative' AS direction, condition, mean_pct, ci_low, ci_high FROM y WHERE mean_pct < 0 ORDER BY mean_pct, condition LIMIT 1),
p AS (SELECT 'positive' AS direction, condition, mean_pct, ci_low, ci_high FROM y WHERE mean_pct > 0 ORDER BY mean_pct DESC, condition LIMIT 1)
SELECT * FROM n UNION ALL SELECT * FROM p
