SELECT row_id, coalesce(COLUMNS(* EXCLUDE (
           row_id, workbook_id, sheet, extracted_at, ppto_neto_cop, venta_neta_cop, venta_neta_kg,
           venta_neta_ant_cop, venta_neta_ant_kg, ppto_neto_kg, ppto_dctos, dctos_act))::VARCHAR, 'nan')
FROM sheet_rows
