-- uses: cleaned_rows
WITH prices AS (
    SELECT row_id, [sheet, sector, categoria, sub_categoria, linea, marca] AS product,
           venta_neta_cop / venta_neta_kg AS price
    FROM cleaned_rows
    WHERE venta_neta_cop > 0 AND venta_neta_kg > 0
),
medians AS (SELECT product, median(price) AS median_price FROM prices GROUP BY product HAVING count(*) >= 5),
spreads AS (
    SELECT product, median_price, median(abs(price - median_price)) AS mad FROM prices NATURAL JOIN medians GROUP BY ALL
)
SELECT row_id, price, median_price, mad
FROM prices NATURAL JOIN spreads
WHERE mad > 0 AND abs(price - median_price) > 10 * mad
