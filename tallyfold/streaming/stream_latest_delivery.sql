-- uses: versions, cleaned_rows
SELECT file_name, workbook_id, received_at, n_versions AS n_deliveries, count(row_id) AS n_rows,
       sum(if(tipo_venta <> 'Calle', venta_neta_cop, 0)) AS company_cop
FROM versions LEFT JOIN cleaned_rows USING (workbook_id)
WHERE is_latest
GROUP BY ALL
