SELECT sheet, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INT AS max_length, NULL::BIGINT AS n_negative
FROM sheet_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    oficina_ventas, tipologia, nif, agrupa_clientes, formato, cod_cliente, nom_cliente,
    sector, categoria, sub_categoria, linea, marca, mes))
GROUP BY ALL
UNION ALL
SELECT sheet, column_name, count(*), count(*) - count(cell), count(DISTINCT cell), NULL, count(*) FILTER (cell < 0)
FROM sheet_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_clave$')))
GROUP BY ALL
UNION ALL
SELECT sheet, column_name, count(*), count(*) - count(cell), count(DISTINCT cell), NULL, count(*) FILTER (cell < 0)
FROM sheet_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')))
GROUP BY ALL
