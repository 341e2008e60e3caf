-- Valid capture lines as typed samples: role and batch from the file name, sanitised features, class code.
WITH p AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM capture_lines),
c AS (
  SELECT *, CASE
      WHEN regexp_matches(line, '^\s*$') THEN 'blank'
      WHEN len(parts) <> 116 THEN 'wrong_width'
      WHEN len(list_filter(parts[2:115], lambda f: NOT regexp_matches(f, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[+-]?NaN|[+-]?Infinity)\s*$'))) > 0 THEN 'non_numeric'
      WHEN parts[-1] NOT IN ('ack', 'benign_traffic', 'scaner', 'syn', 'udp', 'udpplain') THEN 'unknown_label'
      ELSE 'valid' END AS category
  FROM p)
SELECT file_path, line_no,
       regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(train|test)(\d+)\.csv$', 1) AS role,
       regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(train|test)(\d+)\.csv$', 2)::INTEGER AS batch_id,
       list_transform(list_transform(parts[1:115], lambda f: CASE WHEN regexp_matches(f, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[+-]?NaN|[+-]?Infinity)\s*$') THEN TRY_CAST(regexp_replace(f, '^\s+|\s+$', '', 'g') AS DOUBLE) END),
                      lambda v, i: CASE WHEN i = 1 THEN 0.0::DOUBLE ELSE abs(v) + 0.0 END) AS x,
       (CASE parts[-1] WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END)::INTEGER AS label
FROM c WHERE category = 'valid'
