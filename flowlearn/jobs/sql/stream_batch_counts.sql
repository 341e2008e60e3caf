-- Distinct records per topic and epoch-aligned 10-second interval of their own timestamps.
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, ts FROM stream_records)
SELECT topic, make_timestamp((floor(epoch_us(ts) / 10000000) * 10000000)::BIGINT) AS window_start, count(*) AS n
FROM d GROUP BY ALL
