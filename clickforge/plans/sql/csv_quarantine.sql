SELECT file_kind, file_name, line_text, verdict AS reason, count(*) AS occurrences
FROM judged_lines WHERE verdict NOT IN ('accepted', 'skipped')
GROUP BY ALL
