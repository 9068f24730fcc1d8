-- Counts of absolute error of the weekday-mean forecast in 50 equal-width bins; the maximum joins bin 50.
WITH {panel_ctes},
{seasonal_ctes},
e AS (SELECT abs(actual - pred) AS e FROM seasonal WHERE actual IS NOT NULL),
mx AS (SELECT max(e) AS m FROM e),
b AS (
  SELECT CAST(CASE WHEN m = 0 THEN 1 ELSE least(floor(50 * e / m) + 1, 50) END AS INTEGER) AS bin
  FROM e, mx
),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT g.bin, (g.bin - 1) * m / 50 AS lower, g.bin * m / 50 AS upper, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM grid g CROSS JOIN mx LEFT JOIN c ON g.bin = c.bin
