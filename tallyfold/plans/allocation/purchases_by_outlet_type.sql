-- uses: purchase_pairs
SELECT tipologia, count(*) AS n_rows, count(DISTINCT cod_cliente) AS n_agents, sum(COLUMNS('_cop$|_kg$'))
FROM purchase_pairs
GROUP BY tipologia
