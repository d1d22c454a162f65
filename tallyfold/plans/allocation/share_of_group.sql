-- uses: cleaned_rows
SELECT row_id, count(*) OVER peers AS group_rows,
       coalesce(ppto_neto_cop / nullif(sum(ppto_neto_cop) OVER peers, 0), 0) AS share_ppto_neto_cop,
       coalesce(venta_neta_cop / nullif(sum(venta_neta_cop) OVER peers, 0), 0) AS share_venta_neta_cop,
       coalesce(venta_neta_kg / nullif(sum(venta_neta_kg) OVER peers, 0), 0) AS share_venta_neta_kg,
       coalesce(venta_neta_ant_cop / nullif(sum(venta_neta_ant_cop) OVER peers, 0), 0) AS share_venta_neta_ant_cop,
       coalesce(venta_neta_ant_kg / nullif(sum(venta_neta_ant_kg) OVER peers, 0), 0) AS share_venta_neta_ant_kg,
       coalesce(ppto_neto_kg / nullif(sum(ppto_neto_kg) OVER peers, 0), 0) AS share_ppto_neto_kg
FROM cleaned_rows
WHERE tipo_venta = 'Calle'
WINDOW peers AS (
    PARTITION BY workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes)
