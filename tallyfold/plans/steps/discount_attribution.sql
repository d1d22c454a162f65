-- uses: consolidate
SELECT workbook_id, tipo_venta, cod_cliente, ppto_dctos, dctos_act, canal_dctos, sub_canal_dctos, tipologia_dctos
FROM consolidate
