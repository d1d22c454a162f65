-- uses: dated_rows
WITH by_type AS (
    SELECT struct_pack(oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca) AS item,
           mes, month_no, tipo_venta, tipologia, sum(venta_neta_cop) AS amount
    FROM dated_rows
    GROUP BY ALL
),
months AS (
    SELECT item, month_no AS weights_month, sum(amount) AS w
    FROM by_type
    WHERE tipo_venta = 'Calle'
    GROUP BY ALL
    HAVING w > 0
),
chosen AS (
    SELECT p.item, mes, amount AS p, max(weights_month) AS weights_month, arg_max(w, weights_month) AS w
    FROM by_type p LEFT JOIN months m ON p.item = m.item AND weights_month <= month_no
    WHERE tipo_venta = 'Compra'
    GROUP BY ALL
)
SELECT unnest(c.item), c.mes, coalesce(tipologia, '(unassigned)') AS tipologia, weights_month,
       coalesce(p * amount / w, p) + 0 AS allocated_cop
FROM chosen c LEFT JOIN by_type t ON t.tipo_venta = 'Calle' AND t.item = c.item AND t.month_no = weights_month
