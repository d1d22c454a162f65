-- uses: normalize_sheets
WITH items AS (
    SELECT oficina_ventas, categoria, sum(venta_neta_cop) AS c, sum(venta_neta_kg) AS k,
           sum(venta_neta_ant_cop) AS c0, sum(venta_neta_ant_kg) AS k0,
           CASE WHEN k > 0 AND k0 > 0 THEN 'kept' WHEN k > 0 THEN 'new' WHEN k0 > 0 THEN 'lost' ELSE 'other' END AS kind
    FROM normalize_sheets
    WHERE tipo_venta <> 'Calle'
    GROUP BY oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca
)
SELECT oficina_ventas, categoria, sum(c0) AS prior_cop,
       sum(if(kind = 'kept', (k - k0) * c0 / k0, 0)) AS volume_effect,
       sum(if(kind = 'kept', c - k * c0 / k0, 0)) AS price_effect,
       sum(if(kind = 'new', c - c0, 0)) AS new_effect,
       sum(if(kind = 'lost', c - c0, 0)) AS lost_effect,
       sum(if(kind = 'other', c - c0, 0)) AS other_effect,
       sum(c) AS current_cop
FROM items
GROUP BY ALL
