-- log10 of each incremental member's error count, floored at one error.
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
  GROUP BY v.member_id)
SELECT s.member_id::INTEGER AS member_id, m.trial, m.batch_id, (s.n_eval - s.n_correct)::BIGINT AS n_errors,
       log10(greatest((s.n_eval - s.n_correct)::DOUBLE, 1.0)) AS weight
FROM scores s JOIN members m USING (member_id)
WHERE m.run_kind = 'incremental'
