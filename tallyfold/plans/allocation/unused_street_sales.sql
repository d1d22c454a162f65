-- uses: normalize_sheets
WITH keyed AS (
    SELECT *, [oficina_ventas, sector, categoria, sub_categoria, linea, marca, mes] AS slot FROM normalize_sheets
),
bought AS (SELECT DISTINCT workbook_id, cod_cliente, slot FROM keyed WHERE tipo_venta = 'Compra'),
unused AS (
    SELECT s.*,
           CASE WHEN EXISTS (FROM bought b
                             WHERE b.workbook_id = s.workbook_id AND b.slot = s.slot AND b.cod_cliente = r.new_value)
                THEN 'old_code'
                WHEN EXISTS (FROM bought b
                             WHERE b.workbook_id <> s.workbook_id AND b.slot = s.slot AND b.cod_cliente = s.cod_cliente)
                THEN 'other_workbook'
                ELSE 'no_purchase' END AS reason
    FROM (FROM keyed ANTI JOIN bought USING (workbook_id, cod_cliente, slot)) s
    LEFT JOIN recode_rules r ON r.column_name = 'cod_cliente' AND r.old_value = s.cod_cliente
    WHERE tipo_venta = 'Calle'
)
SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes, reason,
       count(*) AS street_rows, sum(venta_neta_cop) AS street_cop
FROM unused
GROUP BY ALL
