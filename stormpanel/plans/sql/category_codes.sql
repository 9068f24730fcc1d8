-- Codes in string sort order over stores with a fact before 2022; NULL and unseen values get the next code.
WITH tr AS (SELECT * FROM store_master WHERE store_id IN (SELECT store_id FROM store_daily WHERE invoice_date < DATE '2022-01-01')),
l AS (
  SELECT 'store_id' AS column_name, CAST(store_id AS VARCHAR) AS value FROM tr
  UNION SELECT 'market_id', CAST(market_id AS VARCHAR) FROM tr UNION SELECT 'region_id', CAST(region_id AS VARCHAR) FROM tr
  UNION SELECT 'area_id', CAST(area_id AS VARCHAR) FROM tr UNION SELECT 'time_zone_code', time_zone_code FROM tr
),
t AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
      FROM l WHERE value IS NOT NULL),
u AS (SELECT column_name, CAST(count(*) AS INTEGER) AS unseen FROM t GROUP BY column_name),
a AS (
  SELECT 'store_id' AS column_name, CAST(store_id AS VARCHAR) AS value FROM store_master
  UNION SELECT 'market_id', CAST(market_id AS VARCHAR) FROM store_master
  UNION SELECT 'region_id', CAST(region_id AS VARCHAR) FROM store_master
  UNION SELECT 'area_id', CAST(area_id AS VARCHAR) FROM store_master
  UNION SELECT 'time_zone_code', time_zone_code FROM store_master
)
SELECT a.column_name, a.value, CAST(coalesce(t.code, u.unseen, 0) AS INTEGER) AS code
FROM a LEFT JOIN t ON a.column_name = t.column_name AND a.value = t.value LEFT JOIN u ON a.column_name = u.column_name
