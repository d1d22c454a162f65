-- The normalised rows whose month label has a number, beside their customer columns before recoding.
-- uses: normalize_sheets, cleaned_rows
SELECT n.*, c.cod_cliente AS own_code, c.nom_cliente AS own_name, c.nif AS own_nif,
       list_position(['ENE', 'FEB', 'MAR', 'ABR', 'MAY', 'JUN', 'JUL', 'AGO', 'SEP', 'OCT', 'NOV', 'DIC'], n.mes)
           AS month_no
FROM normalize_sheets n JOIN cleaned_rows c USING (row_id)
WHERE month_no > 0
