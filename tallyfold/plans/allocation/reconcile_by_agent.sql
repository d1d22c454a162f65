-- uses: normalize_sheets, allocate_purchases
WITH loaded AS (
    SELECT cod_cliente, upper(measure) AS variable, sum(amount) AS total_calculado
    FROM (UNPIVOT allocate_purchases ON COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$') INTO NAME measure VALUE amount)
    GROUP BY ALL
),
source AS (
    SELECT cod_cliente, upper(measure) AS variable, sum(amount) AS total_real
    FROM (UNPIVOT normalize_sheets ON COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$') INTO NAME measure VALUE amount)
    WHERE tipo_venta = 'Compra'
    GROUP BY ALL
)
SELECT *, abs(total_calculado - total_real) <= 0.001 + 1e-9 * abs(total_real) AS balanced
FROM loaded NATURAL JOIN source
