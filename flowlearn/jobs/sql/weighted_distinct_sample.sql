-- 100 distinct devices by successive draws proportional to row count: the smallest keys -ln(u)/count, in order.
WITH c AS (SELECT device_id, count(*) AS weight FROM flow_samples GROUP BY device_id),
keyed AS (SELECT device_id, weight, -ln(((('0x' || substr(md5('distinct_sample/0' || ':' || device_id::VARCHAR), 1, 13))::BIGINT + 0.5) / 4503599627370496.0)) / weight AS key FROM c)
SELECT device_id, weight, draw::INTEGER AS draw
FROM (SELECT device_id, weight, row_number() OVER (ORDER BY key, device_id) AS draw FROM keyed)
WHERE draw <= 100
