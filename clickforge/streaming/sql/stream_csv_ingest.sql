SELECT file_kind, file_name,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected
FROM judged_lines GROUP BY file_kind, file_name
