-- uses: allocate_purchases
WITH loaded AS (
    SELECT sum(COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')) FROM allocate_purchases
),
source AS (
    SELECT sum(COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')) FROM sheet_rows WHERE sheet = 'AC - Compras'
)
SELECT upper(measure) AS variable, l.total AS total_calculado, coalesce(s.total, 0) AS total_real
FROM (FROM loaded UNPIVOT INCLUDE NULLS (total FOR measure IN (COLUMNS(*)))) l
JOIN (FROM source UNPIVOT INCLUDE NULLS (total FOR measure IN (COLUMNS(*)))) s USING (measure)
