SELECT workbook_id, upper(measure) AS variable, sum(amount) AS total
FROM sheet_rows UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')))
GROUP BY ALL
