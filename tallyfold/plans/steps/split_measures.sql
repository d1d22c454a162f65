-- uses: collapsed_purchases
SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
       nif, agrupa_clientes, formato, nom_cliente,
       sector_clave, categoria_clave, sub_categoria_clave, linea_clave, marca_clave, COLUMNS('_cop$|_kg$')
FROM collapsed_purchases
