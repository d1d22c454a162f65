-- uses: normalize_sheets
SELECT row_id, workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
       COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')
FROM normalize_sheets
WHERE tipo_venta = 'Compra'
