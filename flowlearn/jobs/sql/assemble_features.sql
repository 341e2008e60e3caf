-- Statistics in header order as one array; rows with a null statistic dropped.
WITH t AS (SELECT source_file, line_no,
       CASE WHEN regexp_matches(pkt_seq, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(pkt_seq, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(pkt_seq, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(pkt_seq, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(pkt_seq, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS pkt_seq,
       CASE WHEN regexp_matches(dur_stddev, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(dur_stddev, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(dur_stddev, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(dur_stddev, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(dur_stddev, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS dur_stddev,
       CASE WHEN regexp_matches(conn_in_src, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(conn_in_src, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(conn_in_src, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(conn_in_src, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(conn_in_src, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS conn_in_src,
       CASE WHEN regexp_matches(dur_min, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(dur_min, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(dur_min, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(dur_min, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(dur_min, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS dur_min,
       CASE WHEN regexp_matches(state_no, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(state_no, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(state_no, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(state_no, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(state_no, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS state_no,
       CASE WHEN regexp_matches(dur_mean, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(dur_mean, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(dur_mean, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(dur_mean, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(dur_mean, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS dur_mean,
       CASE WHEN regexp_matches(conn_in_dst, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(conn_in_dst, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(conn_in_dst, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(conn_in_dst, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(conn_in_dst, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS conn_in_dst,
       CASE WHEN regexp_matches(drop_rate, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(drop_rate, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(drop_rate, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(drop_rate, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(drop_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS drop_rate,
       CASE WHEN regexp_matches(send_rate, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(send_rate, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(send_rate, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(send_rate, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(send_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS send_rate,
       CASE WHEN regexp_matches(dur_max, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$') THEN CASE WHEN lower(regexp_replace(dur_max, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE WHEN lower(regexp_replace(dur_max, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE WHEN lower(regexp_replace(dur_max, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST(regexp_replace(dur_max, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS dur_max,
       label FROM bot_flows)
SELECT source_file, line_no, [pkt_seq, dur_stddev, conn_in_src, dur_min, state_no, dur_mean, conn_in_dst, drop_rate, send_rate, dur_max] AS features, label FROM t
WHERE NOT list_contains(list_transform([pkt_seq, dur_stddev, conn_in_src, dur_min, state_no, dur_mean, conn_in_dst, drop_rate, send_rate, dur_max], lambda v: v IS NULL), true)
