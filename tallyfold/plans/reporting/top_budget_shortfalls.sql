-- uses: normalize_sheets
WITH customers AS (
    SELECT oficina_ventas, cod_cliente, sum(venta_neta_cop) AS sales, sum(ppto_neto_cop) AS budget,
           budget - sales AS shortfall_cop
    FROM normalize_sheets
    WHERE tipo_venta <> 'Calle'
    GROUP BY oficina_ventas, cod_cliente
)
SELECT oficina_ventas,
       (row_number() OVER (PARTITION BY oficina_ventas ORDER BY shortfall_cop DESC, cod_cliente))::INT AS place,
       cod_cliente, sales AS venta_neta_cop, budget AS ppto_neto_cop, shortfall_cop,
       shortfall_cop / sum(shortfall_cop) OVER (PARTITION BY oficina_ventas) AS share_of_shortfall
FROM customers
WHERE shortfall_cop > 0
QUALIFY place <= 10
