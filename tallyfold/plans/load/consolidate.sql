-- uses: outlet_facts, allocate_purchases
SELECT * EXCLUDE (row_id) FROM outlet_facts
UNION ALL
SELECT * FROM allocate_purchases
