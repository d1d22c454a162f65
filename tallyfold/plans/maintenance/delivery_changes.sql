-- uses: row_counts, versions
WITH compared AS (
    SELECT v.workbook_id, sheet, previous_id, cells, coalesce(venta_neta_cop, 0) AS cop,
           sum(if(r.workbook_id = previous_id, n, 0)) AS a, sum(if(r.workbook_id = previous_id, 0, n)) AS b
    FROM versions v JOIN row_counts r ON r.workbook_id IN (v.workbook_id, previous_id)
    WHERE previous_id IS NOT NULL
    GROUP BY ALL
)
SELECT workbook_id, sheet, previous_id, sum(least(a, b))::BIGINT AS rows_kept,
       sum(b)::BIGINT - rows_kept AS rows_added, sum(a)::BIGINT - rows_kept AS rows_removed,
       sum(a * cop) AS cop_before, sum(b * cop) AS cop_after
FROM compared
GROUP BY workbook_id, sheet, previous_id
