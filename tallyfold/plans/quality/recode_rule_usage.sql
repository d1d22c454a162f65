-- uses: cleaned_rows, spellings
SELECT r.*,
       count(*) FILTER (tipo_venta = 'Compra') AS purchase_rows,
       sum(if(tipo_venta = 'Compra', venta_neta_cop, 0)) AS purchase_cop,
       count(*) FILTER (tipo_venta = 'Calle') AS street_rows,
       (SELECT cleaned <> raw FROM spellings WHERE raw = r.old_value) AS unreachable,
       EXISTS (FROM recode_rules n
               WHERE n.column_name = r.column_name AND n.old_value = r.new_value
                 AND n.old_value <> r.old_value) AS chained
FROM recode_rules r
LEFT JOIN (UNPIVOT cleaned_rows ON cod_cliente, nom_cliente, nif INTO NAME field VALUE cell)
    ON field = r.column_name AND cell = r.old_value
GROUP BY r.column_name, r.old_value, r.new_value
