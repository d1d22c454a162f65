-- uses: cleaned_rows
SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
       sum(venta_neta_cop) AS total
FROM cleaned_rows
WHERE tipo_venta = 'Calle'
GROUP BY ALL
