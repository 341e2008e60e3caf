-- Incremental ensemble with naive Bayes members: each batch's member is fitted on a hashed 70% of its
-- labelled train rows, weighted by the Weibull curve of its accuracy on the other 30% and by its batch,
-- and each test batch is voted on by the members of batches up to its own.
WITH s AS (
  SELECT row_id, batch_id, role, (CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END) AS label,
         list_transform(x, lambda v, i: CASE WHEN i = 1 OR isnan(v) OR isinf(v) THEN 0.0::DOUBLE ELSE abs(v) END) AS x
  FROM flow_samples),
ls AS (SELECT * FROM s WHERE label IS NOT NULL),
tr AS (SELECT *, ((('0x' || substr(md5('holdout/0/0/' || batch_id::VARCHAR || ':' || row_id::VARCHAR), 1, 13))::BIGINT + 0.5) / 4503599627370496.0) < 0.7::DOUBLE AS fit FROM ls WHERE role = 'train'),
fitrows AS (SELECT * FROM tr WHERE fit),
nb AS (SELECT batch_id AS m, count(*)::DOUBLE AS n, count(DISTINCT label)::DOUBLE AS c, max(len(x))::DOUBLE AS d
       FROM fitrows GROUP BY batch_id),
cls AS (SELECT batch_id AS m, label, count(*)::DOUBLE AS nc FROM fitrows GROUP BY ALL),
feat AS (SELECT m, label, j, sum(v) AS s
         FROM (SELECT batch_id AS m, label, unnest(x) AS v, unnest(range(1, len(x) + 1)) AS j FROM fitrows)
         GROUP BY ALL),
tot AS (SELECT m, label, sum(s) AS sc FROM feat GROUP BY ALL),
theta AS (SELECT f.m, f.label, f.j, ln((coalesce(f.s, 0.0) + 1.0) / (coalesce(t.sc, 0.0) + nb.d)) AS lt
          FROM feat f JOIN tot t USING (m, label) JOIN nb USING (m)),
prior AS (SELECT cls.m, cls.label, ln((cls.nc + 1.0) / (nb.n + nb.c)) AS lp FROM cls JOIN nb USING (m)),
pairs AS (
  SELECT row_id, batch_id AS m, 'holdout' AS kind, label, batch_id, x FROM tr WHERE NOT fit
  UNION ALL
  SELECT t.row_id, nb.m, 'test' AS kind, t.label, t.batch_id, t.x FROM ls t JOIN nb ON nb.m <= t.batch_id
  WHERE t.role = 'test'),
px AS (SELECT row_id, m, kind, unnest(x) AS v, unnest(range(1, len(x) + 1)) AS j FROM pairs),
sc AS (SELECT px.row_id, px.m, px.kind, th.label, sum(px.v * th.lt) AS s
       FROM px JOIN theta th ON th.m = px.m AND th.j = px.j GROUP BY ALL),
score AS (SELECT sc.row_id, sc.m, sc.kind, sc.label, coalesce(sc.s, 0.0) + p.lp AS score
          FROM sc JOIN prior p ON p.m = sc.m AND p.label = sc.label),
pred AS (SELECT row_id, m, kind, label AS prediction FROM (
           SELECT *, row_number() OVER (PARTITION BY row_id, m, kind ORDER BY score DESC, label) AS rn FROM score)
         WHERE rn = 1),
hold AS (SELECT pr.m, count(*) AS n_eval, count(*) FILTER (WHERE p.prediction = pr.label) AS n_correct
         FROM pairs pr JOIN pred p ON p.row_id = pr.row_id AND p.m = pr.m AND p.kind = pr.kind
         WHERE pr.kind = 'holdout' GROUP BY pr.m),
w AS (SELECT m, 3.0 * pow(n_correct::DOUBLE / n_eval, 2.0) * pow(2.71::DOUBLE, -pow(n_correct::DOUBLE / n_eval, 3.0))
               * pow(1.04::DOUBLE, m::DOUBLE) AS weight
      FROM hold WHERE n_eval > 0),
tp AS (SELECT row_id, m, prediction FROM pred WHERE kind = 'test'),
tot2 AS (SELECT tp.row_id, tp.prediction AS class, round(sum(w.weight), 6) AS total
         FROM tp JOIN w USING (m) GROUP BY ALL),
best AS (SELECT row_id, class FROM (
           SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY total DESC, class) AS rn FROM tot2 WHERE total > 0)
         WHERE rn = 1),
own AS (SELECT t.row_id, t.batch_id, t.label, tp.prediction AS single
        FROM ls t JOIN tp ON tp.row_id = t.row_id AND tp.m = t.batch_id WHERE t.role = 'test'),
r AS (SELECT own.*, coalesce(best.class, 0) AS ens FROM own LEFT JOIN best USING (row_id))
SELECT 0::INTEGER AS trial, batch_id::INTEGER AS batch_id, count(*) AS n,
       avg((single = label)::DOUBLE) AS single_accuracy, avg((ens = label)::DOUBLE) AS ensemble_accuracy,
       1.0 - avg((ens = label)::DOUBLE) AS ensemble_error
FROM r GROUP BY batch_id
