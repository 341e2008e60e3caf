-- Distinct decodable records of both topics as typed samples.
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM stream_records),
p AS (SELECT *, string_split(regexp_replace(coalesce(value, ''), ',+$', ''), ',') AS parts FROM d),
c AS (
  SELECT *, value IS NOT NULL AND NOT regexp_matches(value, '^\s*$') AND len(parts) = 116
            AND len(list_filter(parts[2:115], lambda f: NOT regexp_matches(f, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[+-]?NaN|[+-]?Infinity)\s*$'))) = 0
            AND parts[-1] IN ('ack', 'benign_traffic', 'scaner', 'syn', 'udp', 'udpplain') AS valid
  FROM p)
SELECT topic, partition, "offset", TRY_CAST(key AS BIGINT) AS key_id,
       CASE topic WHEN 'flows-train' THEN 'train' WHEN 'flows-test' THEN 'test' END AS role,
       list_transform(parts[1:115], lambda f: CASE WHEN regexp_matches(f, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[+-]?NaN|[+-]?Infinity)\s*$') THEN TRY_CAST(regexp_replace(f, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS x, (CASE parts[-1] WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END)::INTEGER AS label, ts
FROM c WHERE valid
