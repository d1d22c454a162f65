SELECT date_trunc('day', extracted_at AT TIME ZONE 'UTC')::TIMESTAMP AT TIME ZONE 'UTC' AS day_start, sheet,
       count(*) AS n_rows,
       count(*) FILTER (
           (oficina_ventas || cod_cliente || sector || categoria || sub_categoria || linea || marca || mes) IS NULL
       ) AS incomplete_rows,
       count(*) FILTER (venta_neta_cop < 0) AS return_rows,
       coalesce(sum(venta_neta_cop), 0) AS venta_neta_cop
FROM sheet_rows
GROUP BY ALL
