-- Multinomial naive Bayes with smoothing 1, in closed form, over sanitised features of labelled rows.
WITH s AS (
  SELECT row_id, role,
         CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2
                         WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END AS label,
         list_transform(x, lambda v, i: CASE WHEN i = 1 THEN 0.0::DOUBLE ELSE abs(v) END) AS x
  FROM flow_samples),
tr AS (SELECT * FROM s WHERE role = 'train' AND label IS NOT NULL),
te AS (SELECT * FROM s WHERE role = 'test' AND label IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n, count(DISTINCT label)::DOUBLE AS c, max(len(x))::DOUBLE AS d FROM tr),
cls AS (SELECT label, count(*)::DOUBLE AS nc FROM tr GROUP BY label),
feat AS (SELECT label, j, sum(v) AS s
         FROM (SELECT label, unnest(x) AS v, unnest(range(1, len(x) + 1)) AS j FROM tr) GROUP BY label, j),
tot AS (SELECT label, sum(s) AS sc FROM feat GROUP BY label),
theta AS (SELECT f.label, f.j, ln((f.s + 1.0) / (t.sc + n.d)) AS lt FROM feat f JOIN tot t USING (label) CROSS JOIN n),
prior AS (SELECT label, ln((nc + 1.0) / (n.n + n.c)) AS lp FROM cls CROSS JOIN n),
tex AS (SELECT row_id, unnest(x) AS v, unnest(range(1, len(x) + 1)) AS j FROM te),
sc AS (SELECT tex.row_id, th.label, sum(tex.v * th.lt) AS s FROM tex JOIN theta th USING (j) GROUP BY ALL),
score AS (SELECT sc.row_id, sc.label, sc.s + p.lp AS score FROM sc JOIN prior p USING (label)),
best AS (SELECT row_id, label FROM (
           SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, label) AS rn FROM score)
         WHERE rn = 1)
SELECT te.row_id, best.label::INTEGER AS prediction, te.label::INTEGER AS label FROM te JOIN best USING (row_id)
