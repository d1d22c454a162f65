SELECT row_id, nif, cod_cliente, COLUMNS('_clave$')::VARCHAR FROM sheet_rows
