-- Each collapsed purchase with each street row of its key. The weights are totalled after the join.
-- uses: normalize_sheets, collapsed_purchases
SELECT p.* REPLACE (
           s.tipologia AS tipologia,
           coalesce(s.ppto_neto_cop / nullif(sum(s.ppto_neto_cop) OVER pairs, 0), 0)
               * p.ppto_neto_cop + 0 AS ppto_neto_cop,
           coalesce(s.venta_neta_cop / nullif(sum(s.venta_neta_cop) OVER pairs, 0), 0)
               * p.venta_neta_cop + 0 AS venta_neta_cop,
           coalesce(s.venta_neta_kg / nullif(sum(s.venta_neta_kg) OVER pairs, 0), 0)
               * p.venta_neta_kg + 0 AS venta_neta_kg,
           coalesce(s.venta_neta_ant_cop / nullif(sum(s.venta_neta_ant_cop) OVER pairs, 0), 0)
               * p.venta_neta_ant_cop + 0 AS venta_neta_ant_cop,
           coalesce(s.venta_neta_ant_kg / nullif(sum(s.venta_neta_ant_kg) OVER pairs, 0), 0)
               * p.venta_neta_ant_kg + 0 AS venta_neta_ant_kg,
           coalesce(s.ppto_neto_kg / nullif(sum(s.ppto_neto_kg) OVER pairs, 0), 0)
               * p.ppto_neto_kg + 0 AS ppto_neto_kg,
           0::DOUBLE AS ppto_dctos,
           0::DOUBLE AS dctos_act)
FROM collapsed_purchases p
JOIN normalize_sheets s
    USING (workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes)
WHERE s.tipo_venta = 'Calle'
WINDOW pairs AS (
    PARTITION BY workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes)
