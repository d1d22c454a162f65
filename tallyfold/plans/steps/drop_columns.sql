SELECT * EXCLUDE (tipologia) FROM sheet_rows WHERE sheet = 'AC - Compras'
