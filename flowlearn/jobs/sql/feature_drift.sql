WITH vals AS (
  SELECT batch_id, feature, abs(x[feature + 1]) AS v
  FROM flow_samples, range(1, 115) AS f(feature)
  WHERE x[feature + 1] IS NOT NULL AND NOT isnan(x[feature + 1])
), counts AS (
  SELECT batch_id, feature, v, count(*) AS n FROM vals GROUP BY ALL
), sides AS (
  SELECT b.batch_id, c.feature, c.v,
         coalesce(sum(c.n) FILTER (c.batch_id = b.batch_id), 0) AS own,
         coalesce(sum(c.n) FILTER (c.batch_id < b.batch_id), 0) AS earlier
  FROM counts c JOIN (SELECT DISTINCT batch_id FROM flow_samples) b ON c.batch_id <= b.batch_id
  GROUP BY ALL
), running AS (
  SELECT batch_id, feature,
         sum(own) OVER upto AS own_upto, sum(earlier) OVER upto AS earlier_upto,
         sum(own) OVER whole AS n, sum(earlier) OVER whole AS n_earlier
  FROM sides
  WINDOW upto AS (PARTITION BY batch_id, feature ORDER BY v), whole AS (PARTITION BY batch_id, feature)
)
SELECT batch_id, CAST(feature AS INTEGER) AS feature, CAST(n AS BIGINT) AS n, CAST(n_earlier AS BIGINT) AS n_earlier,
       max(abs(own_upto / n - earlier_upto / n_earlier)) AS distance
FROM running
WHERE n > 0 AND n_earlier > 0
GROUP BY ALL
