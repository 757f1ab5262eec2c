-- The last review of each case id.
SELECT DISTINCT ON (case_id) * FROM qa_reviews WHERE case_id <> '' ORDER BY case_id, review_id DESC
