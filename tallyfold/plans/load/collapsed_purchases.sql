-- Purchases per allocation key and identity, under the agent's outlet type.
-- uses: normalize_sheets
SELECT workbook_id, oficina_ventas, 'Agente Comercial' AS tipologia, nif, agrupa_clientes, formato, cod_cliente,
       nom_cliente, sector, sector_clave, categoria, categoria_clave, sub_categoria, sub_categoria_clave,
       linea, linea_clave, marca, marca_clave, mes, sum(COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')), tipo_venta
FROM normalize_sheets
WHERE tipo_venta = 'Compra'
GROUP BY ALL
