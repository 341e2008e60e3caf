-- Naive Bayes refitted at each step on labelled train rows of batches 0..step, scored on that step's test rows.
WITH s AS (
  SELECT row_id, batch_id, role, (CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END) AS label,
         list_transform(x, lambda v, i: CASE WHEN i = 1 OR isnan(v) OR isinf(v) THEN 0.0::DOUBLE ELSE abs(v) END) AS x
  FROM flow_samples),
ls AS (SELECT * FROM s WHERE label IS NOT NULL),
steps AS (SELECT DISTINCT batch_id AS m FROM ls),
tr AS (SELECT st.m, ls.label, ls.x FROM ls JOIN steps st ON ls.batch_id <= st.m WHERE ls.role = 'train'),
nb AS (SELECT m, count(*)::DOUBLE AS n, count(DISTINCT label)::DOUBLE AS c, max(len(x))::DOUBLE AS d
       FROM tr GROUP BY m),
cls AS (SELECT m, label, count(*)::DOUBLE AS nc FROM tr GROUP BY ALL),
feat AS (SELECT m, label, j, sum(v) AS s
         FROM (SELECT m, label, unnest(x) AS v, unnest(range(1, len(x) + 1)) AS j FROM tr) GROUP BY ALL),
tot AS (SELECT m, label, sum(s) AS sc FROM feat GROUP BY ALL),
theta AS (SELECT f.m, f.label, f.j, ln((coalesce(f.s, 0.0) + 1.0) / (coalesce(t.sc, 0.0) + nb.d)) AS lt
          FROM feat f JOIN tot t USING (m, label) JOIN nb USING (m)),
prior AS (SELECT cls.m, cls.label, ln((cls.nc + 1.0) / (nb.n + nb.c)) AS lp FROM cls JOIN nb USING (m)),
pairs AS (SELECT t.row_id, nb.m, t.label, t.x FROM ls t JOIN nb ON nb.m = t.batch_id WHERE t.role = 'test'),
px AS (SELECT row_id, m, unnest(x) AS v, unnest(range(1, len(x) + 1)) AS j FROM pairs),
sc AS (SELECT px.row_id, px.m, th.label, sum(px.v * th.lt) AS s
       FROM px JOIN theta th ON th.m = px.m AND th.j = px.j GROUP BY ALL),
score AS (SELECT sc.row_id, sc.m, sc.label, coalesce(sc.s, 0.0) + p.lp AS score
          FROM sc JOIN prior p ON p.m = sc.m AND p.label = sc.label),
pred AS (SELECT row_id, m, label AS prediction FROM (
           SELECT *, row_number() OVER (PARTITION BY row_id, m ORDER BY score DESC, label) AS rn FROM score)
         WHERE rn = 1)
SELECT 'naive_bayes' AS learner, pairs.m::INTEGER AS step, count(*) AS n,
       avg((pred.prediction = pairs.label)::DOUBLE) AS accuracy
FROM pairs JOIN pred USING (row_id, m) GROUP BY pairs.m
