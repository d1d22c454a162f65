SELECT row_id, ppto_dctos, dctos_act, 'Agente Comercial' AS tipologia, 'Compra' AS tipo_venta
FROM sheet_rows
WHERE sheet = 'AC - Compras'
