-- uses: cleaned_rows
WITH RECURSIVE code_rules AS (FROM recode_rules WHERE column_name = 'cod_cliente'),
codes AS (
    FROM (SELECT cod_cliente AS code FROM cleaned_rows UNION SELECT unnest([old_value, new_value]) FROM code_rules)
    WHERE code NOT IN ('nan', '')
),
tax_ids AS (SELECT DISTINCT cod_cliente, nif FROM cleaned_rows WHERE nif NOT IN ('nan', '')),
links AS (
    FROM (SELECT a.cod_cliente AS here, b.cod_cliente AS there FROM tax_ids a JOIN tax_ids b USING (nif)
          UNION SELECT old_value, new_value FROM code_rules
          UNION SELECT new_value, old_value FROM code_rules)
    WHERE here NOT IN ('nan', '') AND there NOT IN ('nan', '')
),
reach AS (
    SELECT code, code AS reached FROM codes
    UNION
    SELECT code, there FROM reach JOIN links ON here = reached
),
sales AS (
    SELECT cod_cliente AS reached, sum(venta_neta_cop) AS cop FROM cleaned_rows WHERE tipo_venta <> 'Calle' GROUP BY ALL
)
SELECT code AS cod_cliente, min(reached) AS group_code, count(*) AS group_size, coalesce(sum(cop), 0) AS group_cop
FROM reach LEFT JOIN sales USING (reached)
GROUP BY code
