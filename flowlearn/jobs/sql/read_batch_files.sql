-- Per role and batch from the file names: files, lines, valid lines, first and last landing time.
WITH p AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM capture_lines),
c AS (
  SELECT *, CASE
      WHEN regexp_matches(line, '^\s*$') THEN 'blank'
      WHEN len(parts) <> 116 THEN 'wrong_width'
      WHEN len(list_filter(parts[2:115], lambda f: NOT regexp_matches(f, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[+-]?NaN|[+-]?Infinity)\s*$'))) > 0 THEN 'non_numeric'
      WHEN parts[-1] NOT IN ('ack', 'benign_traffic', 'scaner', 'syn', 'udp', 'udpplain') THEN 'unknown_label'
      ELSE 'valid' END AS category
  FROM p),
n AS (SELECT *, regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(train|test)(\d+)\.csv$', 1) AS role,
             regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(train|test)(\d+)\.csv$', 2) AS b FROM c)
SELECT role, b::INTEGER AS batch_id, count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
       count(*) FILTER (WHERE category = 'valid') AS n_valid, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM n WHERE role <> '' AND b <> '' GROUP BY ALL
