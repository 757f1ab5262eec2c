SELECT case_id, report_date, min(row_id) AS kept_row_id, first(site_code ORDER BY row_id) AS site_code,
       count(*) AS version_count, list(created_at ORDER BY row_id) AS created_texts
FROM dated_cases
WHERE case_id IS NOT NULL
GROUP BY case_id, report_date
HAVING count(*) > 1
