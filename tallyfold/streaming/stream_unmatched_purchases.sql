-- uses: normalize_sheets
WITH keyed AS (
    SELECT n.*, r.extracted_at,
           [n.oficina_ventas, n.cod_cliente, n.sector, n.categoria, n.sub_categoria, n.linea, n.marca, n.mes] AS k
    FROM normalize_sheets n JOIN sheet_rows r USING (row_id)
)
SELECT row_id, workbook_id, extracted_at, cod_cliente, venta_neta_cop
FROM keyed p
WHERE tipo_venta = 'Compra' AND NOT EXISTS (
    FROM keyed s
    WHERE s.tipo_venta = 'Calle' AND s.workbook_id = p.workbook_id AND s.k = p.k
      AND s.extracted_at <= p.extracted_at + INTERVAL 24 HOURS)
