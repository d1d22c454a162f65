-- uses: reconcile_purchases
SELECT variable, total_real AS total FROM reconcile_purchases
