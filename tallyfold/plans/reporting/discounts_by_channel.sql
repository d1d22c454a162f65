-- uses: consolidate
WITH totals AS (
    SELECT canal_dctos, sub_canal_dctos, sector, sum(dctos_act) AS dctos_act, sum(ppto_dctos) AS ppto_dctos,
           sum(venta_neta_cop) AS venta_neta_cop, sum(ppto_neto_cop) AS ppto_neto_cop
    FROM consolidate
    WHERE tipo_venta <> 'Calle'
    GROUP BY ALL
)
SELECT *, coalesce(dctos_act / nullif(venta_neta_cop + dctos_act, 0), 0) AS discount_rate,
       coalesce(ppto_dctos / nullif(ppto_neto_cop + ppto_dctos, 0), 0) AS budget_rate
FROM totals
