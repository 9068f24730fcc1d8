-- Training (before 2022) and validation sides of the deduplicated facts, summarised.
WITH {panel_ctes}
SELECT CASE WHEN invoice_date < DATE '2022-01-01' THEN 'train' ELSE 'valid' END AS side, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM facts WHERE invoice_date IS NOT NULL GROUP BY 1
