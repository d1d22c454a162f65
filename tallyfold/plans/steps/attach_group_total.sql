-- uses: cleaned_rows
SELECT row_id, venta_neta_cop, sum(venta_neta_cop) OVER peers AS total
FROM cleaned_rows
WHERE tipo_venta = 'Calle'
WINDOW peers AS (
    PARTITION BY workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes)
