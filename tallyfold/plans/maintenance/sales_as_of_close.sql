-- uses: consolidate
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month FROM workbooks
), closes AS (
    SELECT month AS close_month, lead(month) OVER (ORDER BY month) AS next_close FROM dated GROUP BY month
), in_force AS (
    SELECT close_month, next_close, workbook_id
    FROM closes JOIN dated ON month <= close_month
    QUALIFY row_number() OVER (PARTITION BY close_month, file_name ORDER BY received_at DESC, workbook_id DESC) = 1
), states AS (
    SELECT close_month, workbook_id, bool_or(is_now) AS is_now, bool_or(NOT is_now) AS was_before
    FROM (SELECT close_month, workbook_id, true AS is_now FROM in_force
          UNION ALL
          SELECT next_close, workbook_id, false FROM in_force WHERE next_close IS NOT NULL)
    GROUP BY ALL
)
SELECT close_month, tipo_venta, oficina_ventas, mes, count(*) FILTER (is_now) AS n_rows,
       sum(if(is_now, venta_neta_cop, 0)) AS venta_neta_cop,
       sum(if(was_before, 0, consolidate.venta_neta_cop)) AS added_cop,
       sum(if(is_now, 0, consolidate.venta_neta_cop)) AS withdrawn_cop
FROM consolidate JOIN states USING (workbook_id)
GROUP BY ALL
