-- The curated facts table after every landed row is applied: latest load per store-day and distinct load count.
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, invoice_date ORDER BY loaded_at DESC, invoice_count DESC NULLS LAST,
                                 oc_count DESC NULLS LAST, fleet_oc_count DESC NULLS LAST) AS rn
    FROM store_daily) WHERE rn = 1
),
v AS (SELECT store_id, invoice_date, count(DISTINCT loaded_at) AS version FROM store_daily GROUP BY 1, 2)
SELECT r.store_id, r.invoice_date, invoice_count, oc_count, fleet_oc_count, loaded_at, CAST(version AS BIGINT) AS version
FROM r JOIN v ON r.store_id = v.store_id AND r.invoice_date = v.invoice_date
