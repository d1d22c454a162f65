-- uses: normalize_sheets
WITH customers AS (
    SELECT cod_cliente, sum(venta_neta_cop) AS sales
    FROM normalize_sheets
    WHERE tipo_venta <> 'Calle'
    GROUP BY ALL
    HAVING sales > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(sales) OVER ranking AS through, sum(sales) OVER () AS total
    FROM customers
    WINDOW ranking AS (ORDER BY sales DESC, cod_cliente)
)
SELECT cod_cliente, sales AS venta_neta_cop, place, through / total AS cumulative_share,
       CASE WHEN (through - sales) / total < 0.8 THEN 'A'
            WHEN (through - sales) / total < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM ranked
