-- uses: outlet_facts
SELECT * FROM outlet_facts
