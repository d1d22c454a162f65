-- uses: normalize_sheets, collapsed_purchases, purchase_pairs, allocate_purchases
WITH bought AS (
    SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes, measure,
           count(*) AS k, sum(amount) AS p
    FROM (UNPIVOT collapsed_purchases ON COLUMNS('_cop$|_kg$') INTO NAME measure VALUE amount)
    GROUP BY ALL
),
sold AS (
    SELECT workbook_id, oficina_ventas, cod_cliente, sector, categoria, sub_categoria, linea, marca, mes, measure,
           sum(amount) AS w
    FROM (UNPIVOT normalize_sheets ON COLUMNS('_cop$|_kg$') INTO NAME measure VALUE amount)
    WHERE tipo_venta = 'Calle'
    GROUP BY ALL
),
losses AS (
    SELECT workbook_id, measure, sum(p) AS total_real,
           sum(if(w IS NULL, p, 0)) AS lost_unmatched,
           sum(if(w = 0, p, 0)) AS lost_zero_weight,
           sum(if(w <> 0, p * (k - 1) / k, 0)) AS lost_averaging
    FROM bought NATURAL LEFT JOIN sold
    GROUP BY ALL
),
added AS (
    SELECT workbook_id, measure,
           sum(amount * (SELECT greatest(count(*) - 1, 0)
                         FROM cleaned_lookup l WHERE l.tipologia = p.tipologia)) AS added
    FROM (UNPIVOT purchase_pairs ON COLUMNS('_cop$|_kg$') INTO NAME measure VALUE amount) p
    GROUP BY ALL
),
loaded AS (
    SELECT workbook_id, measure, sum(amount) AS total_calculado
    FROM (UNPIVOT allocate_purchases ON COLUMNS('_cop$|_kg$') INTO NAME measure VALUE amount)
    GROUP BY ALL
)
SELECT workbook_id, upper(measure) AS variable, total_real, lost_unmatched, lost_zero_weight, lost_averaging,
       coalesce(added, 0) AS added_by_lookup, total_calculado
FROM losses NATURAL JOIN loaded NATURAL LEFT JOIN added
