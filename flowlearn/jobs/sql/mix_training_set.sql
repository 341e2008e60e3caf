-- Batch 1's labelled train rows plus each teacher-labelled test row with probability trust (committee 0's accuracy).
WITH v AS (SELECT DISTINCT row_id, member_id, prediction FROM member_votes),
lab AS (
  SELECT row_id, batch_id, role,
         CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2
                         WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END AS label
  FROM flow_samples),
cv AS (SELECT m.committee_id, v.row_id, v.prediction FROM v JOIN members m USING (member_id)
       WHERE m.run_kind = 'committee'),
keys AS (SELECT committee_id, row_id FROM cv GROUP BY ALL),
cnt AS (SELECT committee_id, row_id, prediction AS class, count(*) AS c FROM cv
        WHERE prediction IS NOT NULL GROUP BY ALL),
best AS (SELECT committee_id, row_id, class FROM (
           SELECT *, row_number() OVER (PARTITION BY committee_id, row_id ORDER BY c DESC, class) AS rn
           FROM cnt) WHERE rn = 1),
mv AS (SELECT keys.committee_id, keys.row_id, coalesce(best.class, 0) AS prediction
       FROM keys LEFT JOIN best USING (committee_id, row_id)),
trust AS (SELECT coalesce(max(n_correct::DOUBLE / n_eval), 0.0) AS t FROM (
            SELECT count(*) AS n_eval, count(*) FILTER (WHERE mv.prediction = lab.label) AS n_correct
            FROM mv JOIN lab USING (row_id)
            WHERE mv.committee_id = 0 AND lab.role = 'train' AND lab.label IS NOT NULL HAVING count(*) > 0))
SELECT row_id, label::INTEGER AS label, 'labelled' AS source FROM lab
WHERE batch_id = 1 AND role = 'train' AND label IS NOT NULL
UNION ALL
SELECT lab.row_id, mv.prediction::INTEGER AS label, 'pseudo' AS source
FROM mv JOIN lab USING (row_id) CROSS JOIN trust
WHERE mv.committee_id = 0 AND lab.role = 'test' AND lab.batch_id = 1
  AND ((('0x' || substr(md5('mix/0' || ':' || lab.row_id::VARCHAR), 1, 13))::BIGINT + 0.5) / 4503599627370496.0) < trust.t
