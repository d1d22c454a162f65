-- uses: consolidate
SELECT * FROM consolidate
