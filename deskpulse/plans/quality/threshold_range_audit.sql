WITH numbered AS (SELECT *, row_number() OVER () AS rule_no FROM threshold_rules),
findings AS (
    SELECT site_code, priority, 'rule' AS finding FROM numbered
    UNION ALL
    SELECT site_code, priority, 'invalid' FROM numbered WHERE first_day IS NULL OR last_day < first_day
    UNION ALL
    SELECT site_code, priority, 'swapped' FROM numbered WHERE warn > bad
    UNION ALL
    SELECT site_code, priority, 'overlap' FROM numbered a JOIN numbered b USING (site_code, priority)
    WHERE a.rule_no < b.rule_no AND a.first_day <= least(a.last_day, b.last_day)
      AND b.first_day <= least(a.last_day, b.last_day)
    UNION ALL
    SELECT site_code, priority, 'case under ' || least(matching_rules, 2)
    FROM dated_cases JOIN case_limits USING (row_id) WHERE site_code IS NOT NULL AND priority IS NOT NULL
)
SELECT site_code, priority, count(*) FILTER (finding = 'rule') AS rule_rows,
       count(*) FILTER (finding = 'invalid') AS invalid_ranges,
       count(*) FILTER (finding = 'overlap') AS overlapping_pairs,
       count(*) FILTER (finding = 'swapped') AS swapped_limits,
       count(*) FILTER (finding LIKE 'case%') AS total_cases,
       count(*) FILTER (finding = 'case under 0') AS uncovered_cases,
       count(*) FILTER (finding = 'case under 2') AS multi_matched_cases,
       invalid_ranges + overlapping_pairs + swapped_limits = 0 AS is_safe
FROM findings GROUP BY site_code, priority
