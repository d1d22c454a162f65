-- uses: cleaned_rows
WITH mentions AS (
    SELECT workbook_id,
           unnest(['sector', 'categoria', 'sub_categoria', 'linea', 'marca']) AS product_level,
           unnest([sector_clave, categoria_clave, sub_categoria_clave, linea_clave, marca_clave]) AS code_text,
           unnest([sector, categoria, sub_categoria, linea, marca]) AS product_name
    FROM cleaned_rows
),
names AS (
    SELECT product_level, code_text::BIGINT AS code, product_name,
           count(*) AS n_rows, count(DISTINCT workbook_id) AS n_workbooks
    FROM mentions
    WHERE code_text <> 'nan' AND product_name NOT IN ('nan', '')
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY product_level, code ORDER BY n_rows DESC, product_name) = 1 AS is_usual
FROM names
QUALIFY count(*) OVER (PARTITION BY product_level, code) > 1
