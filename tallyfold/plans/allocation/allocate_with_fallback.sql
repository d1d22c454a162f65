-- uses: normalize_sheets
WITH levelled AS (
    SELECT *, struct_pack(workbook_id, oficina_ventas, cod_cliente, mes,
                          product := [sector, categoria, sub_categoria, linea, marca][1:5 - level]) AS peers
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS level FROM normalize_sheets WHERE tipo_venta <> 'Compañia')
),
weights AS (
    SELECT peers, tipologia, sum(venta_neta_cop) AS weight, sum(sum(venta_neta_cop)) OVER (PARTITION BY peers) AS w
    FROM levelled
    WHERE tipo_venta = 'Calle'
    GROUP BY peers, tipologia
),
bought AS (
    SELECT struct_pack(workbook_id, oficina_ventas, cod_cliente,
                       sector, categoria, sub_categoria, linea, marca, mes) AS k,
           level, peers, sum(venta_neta_cop) AS p
    FROM levelled
    WHERE tipo_venta = 'Compra'
    GROUP BY ALL
),
spread AS (
    SELECT k, tipologia, level AS fallback_level, p * weight / w + 0 AS allocated_cop
    FROM bought JOIN weights USING (peers)
    WHERE w > 0
    QUALIFY level = min(level) OVER (PARTITION BY k)
)
SELECT k.*, tipologia, fallback_level, allocated_cop FROM spread
UNION ALL
SELECT k.*, '(unassigned)', NULL, p FROM (FROM bought ANTI JOIN spread USING (k)) WHERE level = 0
