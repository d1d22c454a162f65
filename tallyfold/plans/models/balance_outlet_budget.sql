-- uses: cleaned_rows
WITH RECURSIVE starts AS (
    SELECT oficina_ventas, categoria, tipologia, sum(venta_neta_cop) AS start_cop
    FROM cleaned_rows WHERE tipo_venta = 'Calle' AND venta_neta_cop > 0 GROUP BY ALL
),
targets AS (
    SELECT oficina_ventas, categoria, sum(ppto_neto_cop) AS target
    FROM cleaned_rows WHERE tipo_venta = 'Compra' AND ppto_neto_cop > 0 GROUP BY ALL
),
plans AS (
    SELECT oficina_ventas, tipologia, sum(ppto_neto_cop) AS plan
    FROM cleaned_rows WHERE tipo_venta = 'Calle' AND ppto_neto_cop > 0 GROUP BY ALL
),
kept AS (FROM starts NATURAL JOIN targets NATURAL JOIN plans),
all_targets AS (
    SELECT oficina_ventas, sum(target) AS office_target
    FROM (SELECT DISTINCT oficina_ventas, categoria, target FROM kept) GROUP BY ALL
),
all_plans AS (
    SELECT oficina_ventas, sum(plan) AS office_plan
    FROM (SELECT DISTINCT oficina_ventas, tipologia, plan FROM kept) GROUP BY ALL
),
fitted AS (
    SELECT oficina_ventas, categoria, tipologia, start_cop, target, plan * office_target / office_plan AS plan,
           start_cop AS budget_cop, 0 AS step
    FROM kept NATURAL JOIN all_targets NATURAL JOIN all_plans
    UNION ALL
    SELECT oficina_ventas, categoria, tipologia, start_cop, target, plan,
           budget_cop * if(step % 2 = 0, plan / sum(budget_cop) OVER (PARTITION BY oficina_ventas, tipologia),
                           target / sum(budget_cop) OVER (PARTITION BY oficina_ventas, categoria)),
           step + 1
    FROM fitted
    WHERE step < 50
)
SELECT oficina_ventas, categoria, tipologia, start_cop, budget_cop FROM fitted WHERE step = 50
