-- uses: cleaned_rows
SELECT r.* EXCLUDE (extracted_at) REPLACE (
           if(tipo_venta = 'Compra', NULL, tipologia) AS tipologia,
           coalesce(if(tipo_venta = 'Compra', by_code.new_value, NULL), cod_cliente) AS cod_cliente,
           coalesce(if(tipo_venta = 'Compra', by_name.new_value, NULL), nom_cliente) AS nom_cliente,
           coalesce(if(tipo_venta = 'Compra', by_nif.new_value, NULL), nif) AS nif,
           if(tipo_venta = 'Calle', 0, ppto_dctos) AS ppto_dctos,
           if(tipo_venta = 'Calle', 0, dctos_act) AS dctos_act)
FROM cleaned_rows r
LEFT JOIN recode_rules by_code ON by_code.column_name = 'cod_cliente' AND by_code.old_value = cod_cliente
LEFT JOIN recode_rules by_name ON by_name.column_name = 'nom_cliente' AND by_name.old_value = nom_cliente
LEFT JOIN recode_rules by_nif ON by_nif.column_name = 'nif' AND by_nif.old_value = nif
