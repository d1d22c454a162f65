-- uses: normalize_sheets
WITH by_type AS (
    SELECT struct_pack(workbook_id, oficina_ventas, cod_cliente,
                       sector, categoria, sub_categoria, linea, marca, mes) AS k,
           tipo_venta, tipologia, sum(round(venta_neta_cop)::HUGEINT) AS amount
    FROM normalize_sheets
    GROUP BY ALL
),
bought AS (SELECT k, amount AS p FROM by_type WHERE tipo_venta = 'Compra'),
weights AS (
    SELECT k, tipologia, amount, sum(amount) OVER (PARTITION BY k) AS w
    FROM by_type
    WHERE tipo_venta = 'Calle' AND amount > 0
),
quotas AS (
    SELECT k, tipologia, p, abs(p) * amount // w AS quota, abs(p) * amount % w AS remainder
    FROM bought JOIN weights USING (k)
),
ranked AS (
    SELECT *, abs(p) - sum(quota) OVER (PARTITION BY k) AS left_over,
           row_number() OVER (PARTITION BY k ORDER BY remainder DESC, tipologia) AS claim
    FROM quotas
)
SELECT k.*, tipologia, (sign(p) * (quota + (claim <= left_over)::INT))::BIGINT AS pesos FROM ranked
UNION ALL
SELECT k.*, '(unassigned)', p::BIGINT FROM (FROM bought ANTI JOIN weights USING (k))
