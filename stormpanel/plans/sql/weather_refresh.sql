-- Status per eligible store of an incremental weather load split at 2024-01-01.
WITH w AS (
  SELECT coalesce(store_id, TRY_CAST(NULLIF(regexp_extract(source_file, 'store_(?:id=)?([0-9]+)', 1), '') AS BIGINT)) AS store_id,
         CAST(time AS DATE) AS d, fetched_at FROM store_weather
),
h AS (
  SELECT store_id, count(DISTINCT d) AS held_days,
         count(DISTINCT d) FILTER (WHERE d BETWEEN DATE '2018-01-01' AND DATE '2022-12-31') AS in_span
  FROM w WHERE fetched_at < TIMESTAMP '2024-01-01' AND store_id IS NOT NULL GROUP BY 1
),
i AS (SELECT store_id, count(DISTINCT d) AS incoming_days FROM w WHERE fetched_at >= TIMESTAMP '2024-01-01' AND store_id IS NOT NULL GROUP BY 1),
e AS (
  SELECT DISTINCT store_id FROM store_master WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL
    AND store_id IN (SELECT store_id FROM store_daily)
)
SELECT e.store_id,
  CASE WHEN coalesce(in_span, 0) = 1826 THEN 'cached' WHEN incoming_days > 0 THEN 'updated'
       WHEN held_days IS NULL AND incoming_days IS NULL THEN 'empty' ELSE 'incomplete' END AS status,
  CAST(coalesce(held_days, 0) AS BIGINT) AS held_days, CAST(coalesce(incoming_days, 0) AS BIGINT) AS incoming_days
FROM e LEFT JOIN h ON e.store_id = h.store_id LEFT JOIN i ON e.store_id = i.store_id
