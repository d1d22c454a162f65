-- uses: cleaned_rows
WITH nodes AS (
    SELECT depth, [sector, categoria, sub_categoria, linea, marca][1:depth] AS path,
           sum(venta_neta_cop) AS sales, sum(venta_neta_ant_cop) AS prior
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS depth FROM cleaned_rows WHERE tipo_venta <> 'Calle')
    GROUP BY ALL
)
SELECT n.depth, n.path[1] AS sector, n.path[2] AS categoria, n.path[3] AS sub_categoria, n.path[4] AS linea,
       n.path[5] AS marca, n.sales AS venta_neta_cop, n.prior AS venta_neta_ant_cop,
       (n.sales - n.prior) / nullif(abs(n.prior), 0) AS growth,
       if(parent.sales = 0, 0, n.sales / parent.sales) AS share_of_parent
FROM nodes n LEFT JOIN nodes parent ON parent.depth = n.depth - 1 AND parent.path = n.path[1:n.depth - 1]
