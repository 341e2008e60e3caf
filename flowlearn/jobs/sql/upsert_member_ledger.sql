-- Ledger row per incremental member: holdout counts, Weibull weight and model path.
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
  FROM scores s JOIN im USING (member_id))
SELECT m.member_id::INTEGER AS member_id, m.trial::INTEGER AS trial, m.batch_id::INTEGER AS batch_id,
       coalesce(s.n_correct, 0)::BIGINT AS n_correct, coalesce(s.n_eval, 0)::BIGINT AS n_eval,
       CASE WHEN s.n_eval > 0 THEN 3.0 * pow(s.n_correct::DOUBLE / s.n_eval, 2.0)
            * pow(2.71::DOUBLE, -pow(s.n_correct::DOUBLE / s.n_eval, 3.0)) * pow(1.04::DOUBLE, m.batch_id::DOUBLE) END AS weight,
       m.model_path
FROM members m LEFT JOIN scores s USING (member_id)
WHERE m.run_kind = 'incremental'
