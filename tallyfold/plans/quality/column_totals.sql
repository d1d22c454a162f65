SELECT sheet, upper(measure) AS variable, coalesce(sum(amount), 0) AS total, count(amount) AS n_values
FROM sheet_rows UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')))
GROUP BY ALL
