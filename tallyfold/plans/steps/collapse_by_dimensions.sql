-- uses: normalize_sheets
SELECT tipo_venta, oficina_ventas, tipologia, nif, agrupa_clientes, formato, cod_cliente, nom_cliente,
       sector, sector_clave, categoria, categoria_clave, sub_categoria, sub_categoria_clave,
       linea, linea_clave, marca, marca_clave, mes, sum(COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$'))
FROM normalize_sheets
GROUP BY ALL
