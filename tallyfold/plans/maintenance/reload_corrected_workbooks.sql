-- uses: consolidate, versions
SELECT file_name, workbook_id, n_versions, count(tipo_venta) AS n_rows,
       sum(if(tipo_venta = 'Compañia', venta_neta_cop, 0)) AS direct_cop,
       sum(if(tipo_venta = 'Compra', venta_neta_cop, 0)) AS purchase_cop,
       sum(if(tipo_venta = 'Calle', venta_neta_cop, 0)) AS street_cop
FROM versions LEFT JOIN consolidate USING (workbook_id)
WHERE is_latest
GROUP BY ALL
