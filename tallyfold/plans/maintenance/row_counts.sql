-- How often each distinct row occurs on a sheet of a workbook.
SELECT workbook_id, sheet, venta_neta_cop, cells, count(*) AS n
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (row_id, workbook_id, extracted_at))) AS cells FROM sheet_rows)
GROUP BY ALL
