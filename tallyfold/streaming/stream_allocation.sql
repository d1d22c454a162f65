-- uses: purchase_pairs
SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes, tipologia,
       sum(COLUMNS('_cop$|_kg$'))
FROM purchase_pairs
GROUP BY ALL
