WITH gaps AS (
    SELECT workbook_id, extracted_at,
           extracted_at > lag(extracted_at) OVER (PARTITION BY workbook_id ORDER BY extracted_at) + INTERVAL 30 MINUTES
               AS starts_burst,
           min(extracted_at) FILTER (sheet = 'AC - Compras') OVER (PARTITION BY workbook_id) AS first_purchase,
           min(extracted_at) FILTER (sheet = 'AC - Calle') OVER (PARTITION BY workbook_id) AS first_street
    FROM sheet_rows
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY workbook_id ORDER BY extracted_at) AS burst FROM gaps
)
SELECT workbook_id, min(extracted_at) AS first_at, max(extracted_at) AS last_at, count(*) AS n_rows,
       coalesce(first_purchase <= last_at AND first_street <= last_at, false) AS ready
FROM numbered
GROUP BY workbook_id, burst, first_purchase, first_street
