-- Brute force: each store's up to five nearest other stores within 80 km by haversine distance.
WITH s AS (
  SELECT DISTINCT ON (store_id) store_id, store_latitude AS la, store_longitude AS lo FROM store_master
  WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL
),
d AS (
  SELECT a.store_id, b.store_id AS neighbor_id,
    2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.la - a.la) / 2), 2)
      + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) AS distance_km
  FROM s a JOIN s b ON a.store_id <> b.store_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_km, neighbor_id) AS k FROM d
  WHERE distance_km <= 80
)
SELECT store_id, neighbor_id, CAST(k AS INTEGER) AS neighbor_rank, distance_km FROM r WHERE k <= 5
