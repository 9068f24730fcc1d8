-- Brute force: each store's nearest station (ties by station id) and that station's distinct daily rows.
WITH s AS (
  SELECT DISTINCT ON (store_id) store_id, store_latitude AS la, store_longitude AS lo FROM store_master
  WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL
),
d AS (
  SELECT s.store_id, t.station_id,
    2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(t.latitude - s.la) / 2), 2)
      + cos(radians(s.la)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - s.lo) / 2), 2)))) AS distance_km
  FROM s CROSS JOIN stations t
),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_km, station_id) AS k FROM d) WHERE k = 1),
o AS (SELECT DISTINCT station_id, obs_date, tavg, tmin, tmax, prcp, snow, wspd FROM station_daily)
SELECT n.store_id, o.obs_date, n.station_id, n.distance_km, o.tavg, o.tmin, o.tmax, o.prcp, o.snow, o.wspd
FROM n JOIN o ON n.station_id = o.station_id
