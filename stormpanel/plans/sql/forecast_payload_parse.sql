-- Daily rows of every valid forecast payload, with unit conversion and defaults.
WITH {payload_ctes}
SELECT * FROM payload_rows
