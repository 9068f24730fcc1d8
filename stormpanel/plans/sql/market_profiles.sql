-- Per market: the state in most panel rows, sorted states, first five sorted cities and the store count.
WITH {panel_ctes},
r AS (SELECT * FROM joined WHERE market_id IS NOT NULL),
st AS (
  SELECT market_id, store_state, count(*) AS n FROM r WHERE store_state IS NOT NULL GROUP BY 1, 2
),
top AS (
  SELECT market_id, store_state AS top_state FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY n DESC, store_state) AS k FROM st) WHERE k = 1
),
agg AS (
  SELECT market_id, list_sort(list_distinct(list(store_state) FILTER (WHERE store_state IS NOT NULL))) AS states,
         list_sort(list_distinct(list(store_city) FILTER (WHERE store_city IS NOT NULL)))[1:5] AS cities,
         CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores
  FROM r GROUP BY market_id
)
SELECT agg.market_id, top_state, coalesce(states, []) AS states, coalesce(cities, []) AS cities, n_stores
FROM agg LEFT JOIN top ON agg.market_id = top.market_id
