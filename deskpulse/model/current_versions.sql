-- Per case id: its latest correction or, without one, its last exported row.
SELECT DISTINCT ON (case_id) *
FROM case_rows
WHERE case_id IS NOT NULL
ORDER BY case_id, pulled_at DESC NULLS LAST, update_id DESC NULLS LAST, row_id DESC
