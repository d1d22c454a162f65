SELECT row_id, sheet, 'Compañia' AS tipo_venta, tipologia, ppto_dctos, dctos_act
FROM sheet_rows WHERE sheet IN ('Sin GC y AC', 'Digital', 'GC')
UNION ALL SELECT row_id, sheet, 'Calle', tipologia, 0, 0 FROM sheet_rows WHERE sheet = 'AC - Calle'
UNION ALL SELECT row_id, sheet, 'Compra', NULL, ppto_dctos, dctos_act FROM sheet_rows WHERE sheet = 'AC - Compras'
