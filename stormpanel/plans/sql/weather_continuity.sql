-- Weather coverage per store over 2018-2023: first and last day, distinct days and missing days.
WITH w AS (
  SELECT coalesce(store_id, TRY_CAST(NULLIF(regexp_extract(source_file, 'store_(?:id=)?([0-9]+)', 1), '') AS BIGINT)) AS store_id,
         CAST(time AS DATE) AS d FROM store_weather
),
a AS (
  SELECT store_id, min(d) FILTER (WHERE d BETWEEN DATE '2018-01-01' AND DATE '2023-12-31') AS first_date,
         max(d) FILTER (WHERE d BETWEEN DATE '2018-01-01' AND DATE '2023-12-31') AS last_date,
         count(DISTINCT d) FILTER (WHERE d BETWEEN DATE '2018-01-01' AND DATE '2023-12-31') AS n_days
  FROM w WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT store_id, first_date, last_date, CAST(n_days AS BIGINT) AS n_days, CAST(2191 AS BIGINT) AS expected_days,
       CAST(2191 - n_days AS BIGINT) AS missing_days, 2191 - n_days = 0 AS complete
FROM a
