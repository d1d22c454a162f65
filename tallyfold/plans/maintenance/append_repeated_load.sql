-- uses: consolidate
SELECT file_name, tipo_venta, count(DISTINCT workbook_id) AS n_workbooks, count(*) AS n_rows,
       sum(venta_neta_cop) AS venta_neta_cop, sum(dctos_act) AS dctos_act
FROM consolidate JOIN workbooks USING (workbook_id)
GROUP BY ALL
