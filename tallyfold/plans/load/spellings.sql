-- Every text of the sheets, the lookup and the rules, with what it is cleaned to.
-- uses: decompositions
WITH texts AS (
    SELECT unnest([oficina_ventas, tipologia, nif, agrupa_clientes, formato, cod_cliente, nom_cliente,
                   sector, categoria, sub_categoria, linea, marca, mes]) AS raw
    FROM sheet_rows
    UNION SELECT unnest([tipologia, canal, sub_canal]) FROM outlet_channels
    UNION SELECT old_value FROM recode_rules
),
characters AS (
    SELECT raw, unicode(unnest(string_split(raw, ''))) AS code, generate_subscripts(string_split(raw, ''), 1) AS place
    FROM texts
),
folded AS (
    SELECT raw, flatten(list(coalesce(ascii_codes, [code]) ORDER BY place)) AS codes
    FROM characters LEFT JOIN decompositions USING (code)
    GROUP BY raw
)
SELECT raw,
       coalesce(array_to_string([chr(c) FOR c IN codes IF c BETWEEN 0 AND 127], ''), '') AS folded,
       regexp_replace(coalesce(array_to_string([chr(c) FOR c IN codes IF c BETWEEN 0 AND 127], ''), ''),
                      '[^A-Za-z0-9\x09-\x0D\x1C-\x20]', '', 'g') AS cleaned
FROM folded
UNION ALL SELECT NULL, NULL, 'nan'
