-- uses: consolidate
SELECT tipo_venta, canal, count(*) AS n_rows, sum(venta_neta_cop) AS venta_neta_cop FROM consolidate GROUP BY ALL
