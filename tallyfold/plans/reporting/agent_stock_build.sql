-- uses: dated_rows
WITH months AS (
    SELECT cod_cliente, categoria, month_no,
           sum(if(tipo_venta = 'Compra', venta_neta_kg, 0)) AS bought_kg,
           sum(if(tipo_venta = 'Calle', venta_neta_kg, 0)) AS sold_kg
    FROM dated_rows
    WHERE tipo_venta <> 'Compañia'
    GROUP BY ALL
)
SELECT m.*, sum(e.bought_kg - e.sold_kg) AS stock_change_kg,
       sum(e.sold_kg) FILTER (e.month_no >= m.month_no - 2)
           / nullif(greatest(sum(e.bought_kg) FILTER (e.month_no >= m.month_no - 2), 0), 0) AS sell_through
FROM months m JOIN months e ON e.cod_cliente = m.cod_cliente AND e.categoria = m.categoria AND e.month_no <= m.month_no
GROUP BY ALL
