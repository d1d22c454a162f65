-- uses: normalize_sheets
WITH keys AS (
    SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
           count(DISTINCT (nif, agrupa_clientes, formato, nom_cliente, sector_clave, categoria_clave,
                           sub_categoria_clave, linea_clave, marca_clave))
               FILTER (tipo_venta = 'Compra') AS n_identities,
           sum(venta_neta_cop) FILTER (tipo_venta = 'Compra') AS purchase_cop,
           count(*) FILTER (tipo_venta = 'Calle') AS street_rows,
           sum(if(tipo_venta = 'Calle', venta_neta_cop, 0)) AS street_cop,
           bool_or(tipo_venta = 'Calle' AND venta_neta_cop < 0) AS has_return
    FROM normalize_sheets
    GROUP BY ALL
)
SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes,
       CASE WHEN street_rows = 0 THEN 'no_street' WHEN street_cop = 0 THEN 'zero_weight'
            WHEN n_identities > 1 THEN 'several_identities' WHEN has_return THEN 'negative_weight' END AS problem,
       n_identities, purchase_cop, street_rows, street_cop
FROM keys
WHERE n_identities > 0 AND problem IS NOT NULL
