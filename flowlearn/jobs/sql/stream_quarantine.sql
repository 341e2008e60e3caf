-- Distinct records that do not decode, with the first failing check: blank, wrong_width, non_numeric, unknown_label.
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM stream_records),
p AS (SELECT *, string_split(regexp_replace(coalesce(value, ''), ',+$', ''), ',') AS parts FROM d),
c AS (
  SELECT *, CASE
      WHEN value IS NULL OR regexp_matches(value, '^\s*$') THEN 'blank'
      WHEN len(parts) <> 116 THEN 'wrong_width'
      WHEN len(list_filter(parts[2:115], lambda f: NOT regexp_matches(f, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[+-]?NaN|[+-]?Infinity)\s*$'))) > 0 THEN 'non_numeric'
      WHEN parts[-1] NOT IN ('ack', 'benign_traffic', 'scaner', 'syn', 'udp', 'udpplain') THEN 'unknown_label'
      ELSE 'valid' END AS reason
  FROM p)
SELECT topic, partition, "offset", key, value, ts, reason FROM c WHERE reason <> 'valid'
