-- uses: allocate_purchases
WITH loaded AS (
    SELECT workbook_id, upper(measure) AS variable, sum(amount) AS total_calculado
    FROM allocate_purchases UNPIVOT (amount FOR measure IN (COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')))
    GROUP BY ALL
),
source AS (
    SELECT workbook_id, upper(measure) AS variable, coalesce(sum(amount), 0) AS total_real
    FROM sheet_rows UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')))
    WHERE sheet = 'AC - Compras'
    GROUP BY ALL
)
FROM loaded NATURAL JOIN source
