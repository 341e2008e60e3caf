-- Weibull-weighted vote per trial and test row: greatest positive class total, lowest code on ties, else 0.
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
tv AS (SELECT im.trial, v.row_id, v.prediction, ww.weight
       FROM v JOIN im USING (member_id) LEFT JOIN ww USING (member_id)
       JOIN (SELECT row_id FROM flow_samples WHERE role = 'test') ts USING (row_id)),
keys AS (SELECT DISTINCT trial, row_id FROM tv),
tot AS (SELECT trial, row_id, prediction AS class, round(sum(weight), 6) AS total FROM tv
        WHERE prediction IS NOT NULL AND weight IS NOT NULL GROUP BY ALL),
best AS (SELECT trial, row_id, class FROM (
           SELECT *, row_number() OVER (PARTITION BY trial, row_id ORDER BY total DESC, class) AS rn
           FROM tot WHERE total > 0) WHERE rn = 1)
SELECT keys.trial::INTEGER AS trial, keys.row_id, coalesce(best.class, 0)::INTEGER AS prediction
FROM keys LEFT JOIN best USING (trial, row_id)
