-- Every pair is compared, which only small data allows.
-- uses: cleaned_rows
WITH spelled AS (
    SELECT cod_cliente AS code, upper(regexp_replace(nom_cliente, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM cleaned_rows
    WHERE cod_cliente NOT IN ('nan', '') AND nom_cliente NOT IN ('nan', '')
),
named AS (
    SELECT code, name
    FROM spelled
    GROUP BY code, name
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, name) = 1 AND length(name) >= 8
),
compared AS (
    SELECT a.code AS code_a, b.code AS code_b,
           CASE WHEN abs(length(a.name) - length(b.name)) <= 2 THEN levenshtein(a.name, b.name)::INT END AS distance
    FROM named a JOIN named b ON a.code < b.code
)
FROM compared WHERE distance <= 2
