-- Interval forecasts widened on calendar-risky days, with a warning and percent against the weekday baseline.
WITH {panel_ctes},
{intervals_ctes},
base AS (
  SELECT store_id, isodow(invoice_date) - 1 AS dow, median(oc_count) AS b
  FROM facts WHERE year(invoice_date) = 2021 AND oc_count IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT store_id, avg(CASE WHEN year(invoice_date) = 2021 THEN oc_count END) AS y1,
         avg(CASE WHEN year(invoice_date) = 2019 THEN oc_count END) AS y0
  FROM facts GROUP BY store_id
),
bl AS (
  SELECT base.store_id, dow, b * CASE WHEN y1 / nullif(y0, 0) IS NULL THEN 1.0 ELSE least(greatest(y1 / y0, 0.85), 1.05) END AS baseline
  FROM base JOIN g ON base.store_id = g.store_id
),
k AS (
  SELECT i.*, bl.baseline,
    CASE WHEN month(i.invoice_date) = 12 AND day(i.invoice_date) BETWEEN 24 AND 26 AND coalesce(h.is_day_before_holiday, 0) = 1 THEN 1.0
      WHEN coalesce(h.is_holiday, 0) = 1 OR coalesce(h.is_day_after_holiday, 0) = 1
        OR (month(i.invoice_date) = 12 AND day(i.invoice_date) BETWEEN 24 AND 26)
        OR (month(i.invoice_date) = 11 AND day(i.invoice_date) BETWEEN 25 AND 26)
        OR (month(i.invoice_date) = 1 AND day(i.invoice_date) BETWEEN 1 AND 2) THEN 0.7 ELSE 0.0 END AS risk
  FROM intervals i LEFT JOIN hol_flags h ON i.invoice_date = h.d
  LEFT JOIN bl ON i.store_id = bl.store_id AND isodow(i.invoice_date) - 1 = bl.dow
),
w AS (
  SELECT *, CASE WHEN risk >= 0.85 THEN lower * 0.75 WHEN risk >= 0.6 THEN lower * 0.88 ELSE lower END AS lo,
            CASE WHEN risk >= 0.85 THEN upper * 1.25 WHEN risk >= 0.6 THEN upper * 1.12 ELSE upper END AS hi
  FROM k
)
SELECT store_id, invoice_date, pred, greatest(0.0, least(lo, pred)) AS lower, greatest(0.0, greatest(hi, pred)) AS upper,
       risk >= 0.6 AS warning, CASE WHEN baseline = 0 THEN NULL ELSE 100.0 * (pred - baseline) / baseline END AS pct_vs_baseline
FROM w
