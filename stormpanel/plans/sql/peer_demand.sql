-- Store mean against area and market means in 2021, and fleet dependency.
WITH {panel_ctes},
r AS (SELECT * FROM joined WHERE year(invoice_date) = 2021 AND oc_count IS NOT NULL),
area AS (SELECT area_id, avg(oc_count) AS area_mean FROM r WHERE area_id IS NOT NULL GROUP BY 1),
market AS (SELECT market_id, avg(oc_count) AS market_mean FROM r WHERE market_id IS NOT NULL GROUP BY 1),
st AS (
  SELECT store_id, avg(oc_count) AS store_mean, any_value(area_id) AS area_id, any_value(market_id) AS market_id,
         avg(CASE WHEN oc_count = 0 THEN NULL ELSE CAST(fleet_oc_count AS DOUBLE) / oc_count END) AS fleet_dependency
  FROM r GROUP BY store_id
)
SELECT st.store_id, store_mean, area_mean, market_mean,
       CASE WHEN area_mean = 0 THEN NULL ELSE store_mean / area_mean END AS vs_area,
       CASE WHEN market_mean = 0 THEN NULL ELSE store_mean / market_mean END AS vs_market, fleet_dependency
FROM st LEFT JOIN area ON st.area_id = area.area_id LEFT JOIN market ON st.market_id = market.market_id
