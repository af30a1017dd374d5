-- Store lines under the store rules, in DuckDB SQL: the kept detail rows with their cents.
-- Used as the shared first part of the retail reports' reference queries.
WITH checked AS (
    SELECT f.*,
           CASE WHEN s.state_id IS NULL THEN 'unknown_state'
                WHEN z.zip IS NULL THEN 'unknown_zip'
                WHEN p.prod_id IS NULL THEN 'bad_product'
                WHEN f.first IS NULL OR f.last IS NULL OR f.address IS NULL
                     OR f.city IS NULL OR f.qty IS NULL THEN 'missing_value'
           END AS reason,
           date_trunc('second', f.date) AS invoice_ts
    FROM store_feed f
    LEFT JOIN (SELECT DISTINCT state_id FROM store_states) s ON f.state_id = s.state_id
    LEFT JOIN (SELECT DISTINCT zip FROM store_zips) z ON f.zip = z.zip
    LEFT JOIN (SELECT DISTINCT prod_id, prod_desc, unit_price FROM store_products) p
           ON f.prod_id = p.prod_id AND f.prod_desc = p.prod_desc AND f.unit_price = p.unit_price
),
accepted AS (
    SELECT *, row_number() OVER (PARTITION BY first, last, address, zip, invoice_ts, prod_id
                                 ORDER BY source_file, line_no) AS rn
    FROM checked WHERE reason IS NULL
),
lines AS (
    SELECT *, qty * unit_price AS cents, year(invoice_ts) AS year, month(invoice_ts) AS month
    FROM accepted WHERE rn = 1
)
