SELECT row_id, coalesce(COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$'), 0) FROM sheet_rows
