-- uses: dated_rows
WITH monthly AS (
    SELECT own_code, month_no, own_name, own_nif
    FROM dated_rows
    WHERE own_code NOT IN ('nan', '') AND own_name NOT IN ('nan', '') AND own_nif NOT IN ('nan', '')
    GROUP BY own_code, month_no, own_name, own_nif
    QUALIFY row_number() OVER (PARTITION BY own_code, month_no ORDER BY count(*) DESC, own_name, own_nif) = 1
),
runs AS (
    SELECT *, max(month_no) OVER (PARTITION BY own_code) AS latest,
           row_number() OVER (PARTITION BY own_code ORDER BY month_no)
               - row_number() OVER (PARTITION BY own_code, own_name, own_nif ORDER BY month_no) AS run
    FROM monthly
)
SELECT own_code AS cod_cliente, min(month_no) AS first_month, max(month_no) AS last_month,
       own_name AS nom_cliente, own_nif AS nif, max(month_no) = latest AS is_current
FROM runs
GROUP BY own_code, own_name, own_nif, run, latest
