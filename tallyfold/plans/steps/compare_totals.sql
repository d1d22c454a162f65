-- uses: reconcile_purchases
SELECT * FROM reconcile_purchases
