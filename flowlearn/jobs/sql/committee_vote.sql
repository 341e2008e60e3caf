-- Committee votes weighted by committee accuracy: greatest positive total, lowest code on ties, else 0.
WITH v AS (SELECT DISTINCT row_id, member_id, prediction FROM member_votes),
lab AS (
  SELECT row_id, batch_id, role,
         CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2
                         WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END AS label
  FROM flow_samples),
cv AS (SELECT m.committee_id, v.row_id, v.prediction FROM v JOIN members m USING (member_id)
       WHERE m.run_kind = 'committee'),
keys AS (SELECT committee_id, row_id, count(prediction)::INTEGER AS n_votes FROM cv GROUP BY ALL),
cnt AS (SELECT committee_id, row_id, prediction AS class, count(*) AS c FROM cv
        WHERE prediction IS NOT NULL GROUP BY ALL),
best AS (SELECT committee_id, row_id, class FROM (
           SELECT *, row_number() OVER (PARTITION BY committee_id, row_id ORDER BY c DESC, class) AS rn
           FROM cnt) WHERE rn = 1),
mv AS (SELECT keys.committee_id, keys.row_id, keys.n_votes, coalesce(best.class, 0) AS prediction
       FROM keys LEFT JOIN best USING (committee_id, row_id)),
cw AS (SELECT mv.committee_id, count(*) AS n_eval, count(*) FILTER (WHERE mv.prediction = lab.label) AS n_correct
       FROM mv JOIN lab USING (row_id) WHERE lab.role = 'train' AND lab.label IS NOT NULL GROUP BY ALL),
rk AS (SELECT DISTINCT row_id FROM mv),
tot AS (SELECT mv.row_id, mv.prediction AS class, round(sum(cw.n_correct::DOUBLE / cw.n_eval), 6) AS total
        FROM mv JOIN cw USING (committee_id) GROUP BY ALL),
b AS (SELECT row_id, class FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY total DESC, class) AS rn FROM tot WHERE total > 0)
      WHERE rn = 1)
SELECT rk.row_id, coalesce(b.class, 0)::INTEGER AS prediction FROM rk LEFT JOIN b USING (row_id)
