-- Every capture line prefixed with its 0-based position by file path then line number.
SELECT idx, idx::VARCHAR || ',' || line AS text
FROM (SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS idx, line FROM capture_lines)
