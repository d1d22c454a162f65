SELECT row_id, coalesce(venta_neta_cop / nullif(ppto_neto_cop, 0), 0) AS attainment FROM sheet_rows
