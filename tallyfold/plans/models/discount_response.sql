-- uses: cleaned_rows
WITH points AS (
    SELECT categoria, dctos_act / (venta_neta_cop + dctos_act) AS x, ln(venta_neta_kg / venta_neta_ant_kg) AS y
    FROM cleaned_rows
    WHERE tipo_venta <> 'Calle'
      AND venta_neta_cop > 0 AND venta_neta_kg > 0 AND venta_neta_ant_kg > 0 AND dctos_act >= 0
)
SELECT categoria, count(*) AS n_rows, avg(x) AS mean_rate,
       if(n_rows >= 10 AND count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       avg(y) - slope * mean_rate AS intercept
FROM points
GROUP BY categoria
