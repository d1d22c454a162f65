-- uses: cleaned_rows
WITH sized AS (
    SELECT row_id, oficina_ventas, floor(abs(venta_neta_cop))::BIGINT AS pesos
    FROM cleaned_rows
    WHERE tipo_venta = 'Compra' AND pesos > 0
),
laid_out AS (
    SELECT *, sum(pesos) OVER (PARTITION BY oficina_ventas ORDER BY row_id) AS through,
           sum(pesos) OVER (PARTITION BY oficina_ventas) AS total
    FROM sized
)
SELECT row_id, oficina_ventas, pesos, total::BIGINT AS office_pesos, count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 51)) AS j FROM laid_out)
WHERE (2 * j - 1) * total > 100 * (through - pesos) AND (2 * j - 1) * total <= 100 * through
GROUP BY ALL
