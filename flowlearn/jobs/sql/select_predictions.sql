-- Correct votes of the lowest-numbered member beside the true labels.
WITH v AS (SELECT DISTINCT row_id, member_id, prediction FROM member_votes),
lab AS (
  SELECT row_id,
         CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2
                         WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END AS label
  FROM flow_samples)
SELECT v.row_id, v.prediction, lab.label
FROM v JOIN lab USING (row_id)
WHERE v.member_id = (SELECT min(member_id) FROM members) AND lab.label IS NOT NULL AND v.prediction = lab.label
