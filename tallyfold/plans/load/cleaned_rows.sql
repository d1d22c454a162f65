-- The rows of the known sheets, cleaned and filled but not recoded.
-- uses: spellings
SELECT row_id, workbook_id, sheet, extracted_at,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.oficina_ventas) AS oficina_ventas,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.tipologia) AS tipologia,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.nif) AS nif,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.agrupa_clientes) AS agrupa_clientes,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.formato) AS formato,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.cod_cliente) AS cod_cliente,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.nom_cliente) AS nom_cliente,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.sector) AS sector,
       coalesce(r.sector_clave::VARCHAR, 'nan') AS sector_clave,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.categoria) AS categoria,
       coalesce(r.categoria_clave::VARCHAR, 'nan') AS categoria_clave,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.sub_categoria) AS sub_categoria,
       coalesce(r.sub_categoria_clave::VARCHAR, 'nan') AS sub_categoria_clave,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.linea) AS linea,
       coalesce(r.linea_clave::VARCHAR, 'nan') AS linea_clave,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.marca) AS marca,
       coalesce(r.marca_clave::VARCHAR, 'nan') AS marca_clave,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM r.mes) AS mes,
       coalesce(r.ppto_neto_cop, 0) AS ppto_neto_cop,
       coalesce(r.venta_neta_cop, 0) AS venta_neta_cop,
       coalesce(r.venta_neta_kg, 0) AS venta_neta_kg,
       coalesce(r.venta_neta_ant_cop, 0) AS venta_neta_ant_cop,
       coalesce(r.venta_neta_ant_kg, 0) AS venta_neta_ant_kg,
       coalesce(r.ppto_neto_kg, 0) AS ppto_neto_kg,
       coalesce(r.ppto_dctos, 0) AS ppto_dctos,
       coalesce(r.dctos_act, 0) AS dctos_act,
       CASE sheet WHEN 'AC - Compras' THEN 'Compra' WHEN 'AC - Calle' THEN 'Calle' ELSE 'Compañia' END AS tipo_venta
FROM sheet_rows r
WHERE sheet IN ('Sin GC y AC', 'Digital', 'GC', 'AC - Compras', 'AC - Calle')
