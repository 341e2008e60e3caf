-- Right and wrong vote counts per member over every labelled row it scored.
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
SELECT member_id::INTEGER AS member_id, n_right, n_wrong,
       n_right::DOUBLE / (n_right + n_wrong) AS accuracy,
       1.0 - n_right::DOUBLE / (n_right + n_wrong) AS error
FROM (SELECT v.member_id,
             count(*) FILTER (WHERE v.prediction = lab.label) AS n_right,
             count(*) FILTER (WHERE v.prediction IS NULL OR v.prediction <> lab.label) AS n_wrong
      FROM v JOIN lab USING (row_id) WHERE lab.label IS NOT NULL GROUP BY v.member_id)
