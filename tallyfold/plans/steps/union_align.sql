-- uses: purchase_pairs, discount_rows
SELECT * EXCLUDE (tipo_venta) FROM purchase_pairs
UNION ALL
SELECT * EXCLUDE (ppto_dctos, dctos_act, tipo_venta), 0, 0, 0, 0, 0, 0, ppto_dctos, dctos_act FROM discount_rows
