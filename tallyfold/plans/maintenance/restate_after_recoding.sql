-- uses: cleaned_rows, normalize_sheets, cleaned_lookup, allocate_purchases
WITH affected AS (
    SELECT c.workbook_id, count(*) AS recoded_rows
    FROM cleaned_rows c JOIN normalize_sheets n USING (row_id)
    WHERE (c.cod_cliente, c.nom_cliente, c.nif) <> (n.cod_cliente, n.nom_cliente, n.nif)
    GROUP BY ALL
),
keyed AS (
    SELECT *, [oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes] AS k FROM cleaned_rows
),
bought AS (
    SELECT workbook_id, k, sum(venta_neta_cop) AS p
    FROM keyed
    WHERE tipo_venta = 'Compra'
    GROUP BY workbook_id, k, nif, agrupa_clientes, formato, nom_cliente,
             sector_clave, categoria_clave, sub_categoria_clave, linea_clave, marca_clave
),
unrecoded AS (
    SELECT workbook_id, tipologia,
           coalesce(p * venta_neta_cop / nullif(sum(venta_neta_cop) OVER (PARTITION BY workbook_id, k), 0), 0) AS cop
    FROM bought JOIN keyed USING (workbook_id, k)
    WHERE tipo_venta = 'Calle'
    UNION ALL
    SELECT workbook_id, 'Agente Comercial', 0 FROM bought
),
earlier AS (
    SELECT workbook_id, count(*) AS rows_before, sum(cop) AS cop_before
    FROM unrecoded LEFT JOIN cleaned_lookup USING (tipologia)
    GROUP BY ALL
),
later AS (
    SELECT workbook_id, count(*) AS rows_after, sum(venta_neta_cop) AS cop_after FROM allocate_purchases GROUP BY ALL
)
SELECT workbook_id, recoded_rows, rows_before, rows_after, cop_before, cop_after
FROM affected NATURAL JOIN earlier NATURAL JOIN later
