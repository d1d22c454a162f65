-- uses: dated_rows
SELECT oficina_ventas, categoria, shown::INT AS month_no,
       sum(if(r.month_no = shown, venta_neta_cop, 0)) AS sales_cop,
       sum(if(r.month_no = shown, ppto_neto_cop, 0)) AS budget_cop,
       sum(if(r.month_no <= shown, venta_neta_cop, 0)) AS ytd_sales_cop,
       sum(if(r.month_no <= shown, ppto_neto_cop, 0)) AS ytd_budget_cop,
       sum(if(r.month_no <= shown, venta_neta_cop, ppto_neto_cop)) AS outlook_cop
FROM (SELECT *, unnest(range(1, 13)) AS shown FROM dated_rows WHERE tipo_venta <> 'Calle') r
GROUP BY oficina_ventas, categoria, shown
