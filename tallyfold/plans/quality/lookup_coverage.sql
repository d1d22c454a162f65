-- uses: cleaned_rows, cleaned_lookup
WITH used AS (
    SELECT if(tipo_venta = 'Compra', 'Agente Comercial', tipologia) AS outlet, count(*) AS n, sum(venta_neta_cop) AS cop
    FROM cleaned_rows
    GROUP BY ALL
),
listed AS (
    SELECT tipologia AS outlet, count(*) AS entries, count(DISTINCT (canal, sub_canal)) AS channels
    FROM cleaned_lookup
    GROUP BY ALL
)
SELECT outlet AS tipologia,
       CASE WHEN entries IS NULL THEN 'missing' WHEN n IS NULL THEN 'unused' WHEN channels > 1 THEN 'conflict'
            WHEN entries > 1 THEN 'repeated' ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_rows, coalesce(cop, 0) AS venta_neta_cop,
       coalesce(entries, 0) AS n_entries, coalesce(channels, 0) AS n_channels
FROM used FULL JOIN listed USING (outlet)
