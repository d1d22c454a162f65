-- uses: spellings
SELECT row_id, folded AS nom_cliente FROM sheet_rows LEFT JOIN spellings ON raw = nom_cliente
