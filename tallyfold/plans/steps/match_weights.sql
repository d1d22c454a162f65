-- uses: cleaned_rows, split_measures
WITH street AS (
    SELECT row_id, workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
           tipologia, COLUMNS('(.*_cop|.*_kg)$') AS '\1_calle'
    FROM cleaned_rows
    WHERE tipo_venta = 'Calle'
),
purchases AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_cop$|_kg$')), COLUMNS('(.*_cop|.*_kg)$') AS '\1_compra'
    FROM split_measures
)
FROM street NATURAL JOIN purchases
