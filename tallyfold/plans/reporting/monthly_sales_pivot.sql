-- uses: consolidate
SELECT tipo_venta, canal, marca,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'ENE'), 0) AS cop_ene,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'FEB'), 0) AS cop_feb,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'MAR'), 0) AS cop_mar,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'ABR'), 0) AS cop_abr,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'MAY'), 0) AS cop_may,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'JUN'), 0) AS cop_jun,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'JUL'), 0) AS cop_jul,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'AGO'), 0) AS cop_ago,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'SEP'), 0) AS cop_sep,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'OCT'), 0) AS cop_oct,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'NOV'), 0) AS cop_nov,
       coalesce(sum(venta_neta_cop) FILTER (mes = 'DIC'), 0) AS cop_dic,
       coalesce(sum(venta_neta_cop) FILTER (
           mes NOT IN ('ENE', 'FEB', 'MAR', 'ABR', 'MAY', 'JUN', 'JUL', 'AGO', 'SEP', 'OCT', 'NOV', 'DIC')
       ), 0) AS cop_other,
       sum(venta_neta_cop) AS cop_total
FROM consolidate
GROUP BY ALL
