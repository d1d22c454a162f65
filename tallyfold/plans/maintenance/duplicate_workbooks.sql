-- uses: row_counts
WITH contents AS (
    SELECT workbook_id, sum(n)::BIGINT AS n_rows, n_rows - count(*) AS repeated_rows,
           list_sort(list((cells, n))) AS content
    FROM row_counts
    GROUP BY workbook_id
)
SELECT workbook_id, n_rows, repeated_rows,
       min(workbook_id) OVER (PARTITION BY content) AS first_copy, count(*) OVER (PARTITION BY content) AS n_copies
FROM contents
