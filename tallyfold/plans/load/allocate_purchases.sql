-- uses: purchase_pairs, collapsed_purchases, cleaned_lookup
WITH stacked AS (
    SELECT * FROM purchase_pairs
    UNION ALL
    SELECT * REPLACE (0 AS ppto_neto_cop, 0 AS venta_neta_cop, 0 AS venta_neta_kg,
                      0 AS venta_neta_ant_cop, 0 AS venta_neta_ant_kg, 0 AS ppto_neto_kg)
    FROM collapsed_purchases
)
SELECT stacked.*, canal, sub_canal,
       'Tradicional' AS canal_dctos, 'Agente Comercial' AS sub_canal_dctos, tipologia AS tipologia_dctos
FROM stacked LEFT JOIN cleaned_lookup USING (tipologia)
