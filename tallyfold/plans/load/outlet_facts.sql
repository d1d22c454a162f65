-- The facts of the direct and street rows, each with the row it came from.
-- uses: normalize_sheets, cleaned_lookup
SELECT n.* EXCLUDE (sheet), canal, sub_canal,
       canal AS canal_dctos, if(sheet = 'GC', formato, sub_canal) AS sub_canal_dctos, tipologia AS tipologia_dctos
FROM normalize_sheets n LEFT JOIN cleaned_lookup USING (tipologia)
WHERE tipo_venta <> 'Compra'
