-- Dense 6 x 6 actual-by-predicted counts of the Weibull-weighted ensemble per trial and test batch.
WITH v AS (SELECT DISTINCT row_id, member_id, prediction FROM member_votes),
lab AS (
  SELECT row_id, batch_id, role,
         CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2
                         WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END AS label
  FROM flow_samples),
scores AS (
  SELECT v.member_id, count(*) FILTER (WHERE v.prediction = lab.label) AS n_correct, count(*) AS n_eval
  FROM v JOIN lab USING (row_id)
  WHERE lab.label IS NOT NULL AND lab.role = 'train'
  GROUP BY v.member_id),
im AS (SELECT member_id, trial, batch_id AS m_batch FROM members WHERE run_kind = 'incremental'),
ww AS (
  SELECT s.member_id,
         3.0 * pow(s.n_correct::DOUBLE / s.n_eval, 2.0) * pow(2.71::DOUBLE, -pow(s.n_correct::DOUBLE / s.n_eval, 3.0))
           * pow(1.04::DOUBLE, im.m_batch::DOUBLE) AS weight,
         log10(greatest((s.n_eval - s.n_correct)::DOUBLE, 1.0)) AS log_weight
  FROM scores s JOIN im USING (member_id)),
t AS (SELECT row_id, batch_id, label FROM lab WHERE role = 'test' AND label IS NOT NULL),
j AS (SELECT im.trial, t.row_id, t.batch_id, t.label, im.m_batch, v.prediction, ww.weight, ww.log_weight
      FROM v JOIN im USING (member_id) LEFT JOIN ww USING (member_id) JOIN t USING (row_id)),
own AS (SELECT trial, row_id, batch_id, label, coalesce(prediction, -1) AS own_pred FROM j WHERE m_batch = batch_id),
tot AS (SELECT trial, row_id, prediction AS class, round(sum(weight), 6) AS total FROM j
        WHERE m_batch <= batch_id AND prediction IS NOT NULL AND weight IS NOT NULL GROUP BY ALL),
best AS (SELECT trial, row_id, class FROM (
           SELECT *, row_number() OVER (PARTITION BY trial, row_id ORDER BY total DESC, class) AS rn
           FROM tot WHERE total > 0) WHERE rn = 1),
keys AS (SELECT DISTINCT trial, row_id, batch_id, label FROM j),
r AS (SELECT keys.*, coalesce(best.class, 0) AS prediction FROM keys LEFT JOIN best USING (trial, row_id)),
grid AS (SELECT g.trial, g.batch_id, a.range AS label, p.range AS prediction
         FROM (SELECT DISTINCT trial, batch_id FROM r) g CROSS JOIN range(6) a CROSS JOIN range(6) p)
SELECT grid.trial::INTEGER AS trial, grid.batch_id::INTEGER AS batch_id, grid.label::INTEGER AS label,
       grid.prediction::INTEGER AS prediction, count(r.row_id) AS n
FROM grid LEFT JOIN r ON r.trial = grid.trial AND r.batch_id = grid.batch_id AND r.label = grid.label
                     AND r.prediction = grid.prediction
GROUP BY ALL
