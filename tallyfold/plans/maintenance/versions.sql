-- Each delivery's place among those of its file.
SELECT *, lag(workbook_id) OVER in_order AS previous_id, lead(workbook_id) OVER in_order IS NULL AS is_latest,
       count(*) OVER (PARTITION BY file_name) AS n_versions
FROM workbooks
WINDOW in_order AS (PARTITION BY file_name ORDER BY received_at, workbook_id)
