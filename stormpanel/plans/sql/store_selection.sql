-- The 50 smallest store ids among stores with both coordinates and at least one fact.
SELECT store_id, CAST(row_number() OVER (ORDER BY store_id) AS INTEGER) AS rank FROM (
  SELECT DISTINCT store_id FROM store_master
  WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL AND store_id IN (SELECT store_id FROM store_daily)
  ORDER BY store_id LIMIT 50)
