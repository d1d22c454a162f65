-- uses: allocate_purchases
SELECT sum(COLUMNS('_cop$|_kg$|^ppto_dctos$|^dctos_act$')) FROM allocate_purchases
