-- uses: normalize_sheets
SELECT row_id, workbook_id, COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$') FROM normalize_sheets
