-- uses: collapsed_purchases
SELECT * EXCLUDE (ppto_neto_cop, venta_neta_cop, venta_neta_kg, venta_neta_ant_cop, venta_neta_ant_kg, ppto_neto_kg)
FROM collapsed_purchases
