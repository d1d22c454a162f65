-- uses: consolidate
SELECT tipo_venta, grouping(oficina_ventas, canal, mes)::INT AS rolled_up, oficina_ventas, canal, mes,
       sum(venta_neta_cop) AS venta_neta_cop, sum(ppto_neto_cop) AS ppto_neto_cop,
       coalesce(sum(venta_neta_cop) / nullif(sum(ppto_neto_cop), 0), 0) AS attainment
FROM consolidate
GROUP BY tipo_venta, CUBE (oficina_ventas, canal, mes)
