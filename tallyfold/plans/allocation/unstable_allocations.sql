-- uses: normalize_sheets, purchase_pairs
WITH keys AS (
    SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
           sum(venta_neta_cop) FILTER (tipo_venta = 'Compra') AS purchase_cop,
           sum(venta_neta_cop) FILTER (tipo_venta = 'Calle') AS street_cop,
           sum(abs(venta_neta_cop)) FILTER (tipo_venta = 'Calle') / nullif(abs(street_cop), 0) AS leverage
    FROM normalize_sheets
    GROUP BY workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes
),
booked AS (
    SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
           sum(abs(venta_neta_cop)) AS booked_cop
    FROM purchase_pairs
    GROUP BY ALL
)
FROM keys NATURAL JOIN booked WHERE leverage > 3
