SELECT row_id, regexp_replace(nif, '[^A-Za-z0-9\x09-\x0D\x1C-\x20]', '', 'g') AS nif FROM sheet_rows
