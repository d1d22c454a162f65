-- uses: normalize_sheets
SELECT row_id, cod_cliente, nom_cliente, nif FROM normalize_sheets WHERE tipo_venta = 'Compra'
