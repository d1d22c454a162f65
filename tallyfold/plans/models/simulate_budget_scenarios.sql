-- uses: consolidate
WITH factors AS (
    SELECT *,
           if(scenario = 'price_rise', 1.05e0 * if(sector = 'Lacteos', 1.03e0, 1), 1) AS p,
           CASE WHEN scenario = 'price_rise' AND canal = 'Tradicional' THEN 0.98e0
                WHEN scenario = 'discount_cut' AND canal = 'Moderno' AND sector = 'Bebidas' THEN 0.97e0 ELSE 1 END AS v,
           if(scenario = 'discount_cut', 0.9e0 * if(sub_canal_dctos = 'Agente Comercial', 0.8e0, 1), 1) AS d
    FROM consolidate, (VALUES ('base'), ('price_rise'), ('discount_cut')) AS scenarios (scenario)
    WHERE tipo_venta <> 'Calle'
)
SELECT scenario, oficina_ventas, canal, categoria, mes, sum(ppto_neto_kg * v) AS budget_kg,
       sum(ppto_dctos * p * v * d) AS discounts_cop, sum((ppto_neto_cop + ppto_dctos * (1 - d)) * p * v) AS net_cop
FROM factors
GROUP BY ALL
