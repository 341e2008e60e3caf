-- Accuracy of each incremental member on labelled test rows of its own and every later batch, by age.
WITH v AS (SELECT DISTINCT row_id, member_id, prediction FROM member_votes),
lab AS (
  SELECT row_id, batch_id, role,
         CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2
                         WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END AS label
  FROM flow_samples)
SELECT m.trial::INTEGER AS trial, m.member_id::INTEGER AS member_id, m.batch_id::INTEGER AS member_batch,
       lab.batch_id::INTEGER AS batch_id, (lab.batch_id - m.batch_id)::INTEGER AS age, count(*) AS n,
       avg(coalesce(v.prediction = lab.label, false)::DOUBLE) AS accuracy
FROM v JOIN members m USING (member_id) JOIN lab USING (row_id)
WHERE m.run_kind = 'incremental' AND lab.role = 'test' AND lab.label IS NOT NULL AND lab.batch_id >= m.batch_id
GROUP BY ALL
