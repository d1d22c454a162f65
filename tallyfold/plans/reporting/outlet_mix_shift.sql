-- uses: dated_rows
WITH mix AS (
    SELECT cod_cliente, month_no, tipologia,
           sum(venta_neta_cop) / sum(sum(venta_neta_cop)) OVER (PARTITION BY cod_cliente, month_no) AS share
    FROM dated_rows
    WHERE tipo_venta = 'Calle' AND venta_neta_cop > 0
    GROUP BY cod_cliente, month_no, tipologia
),
months AS (
    SELECT cod_cliente, month_no, count(*) AS n_types, first(tipologia ORDER BY share DESC, tipologia) AS top_type,
           lag(month_no) OVER (PARTITION BY cod_cliente ORDER BY month_no) AS previous_month
    FROM mix
    GROUP BY cod_cliente, month_no
)
SELECT m.*,
       if(previous_month IS NULL, NULL, (
           SELECT coalesce(sum(least(a.share, b.share)), 0)
           FROM mix a JOIN mix b USING (cod_cliente, tipologia)
           WHERE a.cod_cliente = m.cod_cliente AND a.month_no = m.month_no AND b.month_no = m.previous_month
       )) AS overlap
FROM months m
