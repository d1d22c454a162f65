-- uses: spellings
WITH counted AS (
    SELECT column_name, cell, count(*) AS n
    FROM sheet_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        oficina_ventas, tipologia, nif, agrupa_clientes, formato, cod_cliente, nom_cliente,
        sector, categoria, sub_categoria, linea, marca, mes))
    WHERE sheet IN ('Sin GC y AC', 'Digital', 'GC', 'AC - Compras', 'AC - Calle')
    GROUP BY ALL
)
SELECT column_name, cleaned, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS usual_spelling
FROM counted JOIN spellings ON raw IS NOT DISTINCT FROM cell
GROUP BY ALL
HAVING n_spellings > 1
