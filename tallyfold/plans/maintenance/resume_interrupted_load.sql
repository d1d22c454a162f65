-- uses: consolidate
SELECT workbook_id, tipo_venta, count(*) AS n_rows, sum(COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$'))
FROM consolidate
GROUP BY ALL
