-- uses: normalize_sheets
WITH by_type AS (
    SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes, tipologia,
           sum(COLUMNS('_cop$|_kg$')), tipo_venta
    FROM normalize_sheets
    GROUP BY ALL
),
p AS (FROM by_type WHERE tipo_venta = 'Compra'),
t AS (FROM by_type WHERE tipo_venta = 'Calle'),
w AS (
    SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
           sum(COLUMNS('_cop$|_kg$'))
    FROM t
    GROUP BY ALL
)
SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes, t.tipologia,
       coalesce(p.ppto_neto_cop * t.ppto_neto_cop / nullif(w.ppto_neto_cop, 0), 0) + 0 AS ppto_neto_cop,
       coalesce(p.venta_neta_cop * t.venta_neta_cop / nullif(w.venta_neta_cop, 0), 0) + 0 AS venta_neta_cop,
       coalesce(p.venta_neta_kg * t.venta_neta_kg / nullif(w.venta_neta_kg, 0), 0) + 0 AS venta_neta_kg,
       coalesce(p.venta_neta_ant_cop * t.venta_neta_ant_cop / nullif(w.venta_neta_ant_cop, 0), 0) + 0
           AS venta_neta_ant_cop,
       coalesce(p.venta_neta_ant_kg * t.venta_neta_ant_kg / nullif(w.venta_neta_ant_kg, 0), 0) + 0 AS venta_neta_ant_kg,
       coalesce(p.ppto_neto_kg * t.ppto_neto_kg / nullif(w.ppto_neto_kg, 0), 0) + 0 AS ppto_neto_kg
FROM p
JOIN t USING (workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes)
JOIN w USING (workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes)
UNION ALL
SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes, '(unassigned)',
       if(w.ppto_neto_cop <> 0, 0, p.ppto_neto_cop),
       if(w.venta_neta_cop <> 0, 0, p.venta_neta_cop),
       if(w.venta_neta_kg <> 0, 0, p.venta_neta_kg),
       if(w.venta_neta_ant_cop <> 0, 0, p.venta_neta_ant_cop),
       if(w.venta_neta_ant_kg <> 0, 0, p.venta_neta_ant_kg),
       if(w.ppto_neto_kg <> 0, 0, p.ppto_neto_kg)
FROM p
LEFT JOIN w USING (workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes)
WHERE coalesce(w.ppto_neto_cop, 0) = 0
   OR coalesce(w.venta_neta_cop, 0) = 0
   OR coalesce(w.venta_neta_kg, 0) = 0
   OR coalesce(w.venta_neta_ant_cop, 0) = 0
   OR coalesce(w.venta_neta_ant_kg, 0) = 0
   OR coalesce(w.ppto_neto_kg, 0) = 0
