-- uses: outlet_facts
SELECT row_id, tipologia, canal, sub_canal FROM outlet_facts
