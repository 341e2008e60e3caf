-- Test records scored by the all-zero logistic model: margin 0, prediction 0, target attack or benign.
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM stream_records),
p AS (SELECT *, string_split(regexp_replace(coalesce(value, ''), ',+$', ''), ',') AS parts FROM d),
c AS (
  SELECT *, value IS NOT NULL AND NOT regexp_matches(value, '^\s*$') AND len(parts) = 116
            AND len(list_filter(parts[2:115], lambda f: NOT regexp_matches(f, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[+-]?NaN|[+-]?Infinity)\s*$'))) = 0
            AND parts[-1] IN ('ack', 'benign_traffic', 'scaner', 'syn', 'udp', 'udpplain') AS valid
  FROM p)
SELECT topic, partition, "offset", 0.0::DOUBLE AS margin, 0::INTEGER AS prediction,
       CASE WHEN (CASE parts[-1] WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END) <> 1 THEN 1 ELSE 0 END::INTEGER AS target
FROM c WHERE valid AND topic = 'flows-test'
