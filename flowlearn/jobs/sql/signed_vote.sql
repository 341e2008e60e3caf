-- Boosting vote: greatest vote-weight total among voted classes, even if negative; 0 when no votes.
WITH v AS (SELECT DISTINCT row_id, member_id, prediction FROM member_votes),
lab AS (
  SELECT row_id,
         CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2
                         WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END AS label
  FROM flow_samples),
bm AS (SELECT member_id, position FROM members WHERE run_kind = 'boosting'),
brows AS (SELECT DISTINCT lab.row_id, lab.label FROM v JOIN bm USING (member_id) JOIN lab USING (row_id)
          WHERE lab.label IS NOT NULL),
nrows AS (SELECT count(*)::DOUBLE AS n FROM brows),
eps AS (
  SELECT bm.member_id,
         least(greatest(1.0 - coalesce(c.n_correct, 0) / nrows.n, 1e-10), 1.0 - 1e-10) AS epsilon
  FROM bm CROSS JOIN nrows
  LEFT JOIN (SELECT v.member_id, count(*) AS n_correct FROM v JOIN brows USING (row_id)
             WHERE v.prediction = brows.label GROUP BY v.member_id) c USING (member_id)),
vw AS (SELECT member_id, ln(1.0 / (epsilon / (1.0 - epsilon))) AS vote_weight FROM eps),
bv AS (SELECT v.row_id, v.prediction, vw.vote_weight FROM v JOIN vw USING (member_id)),
rk AS (SELECT DISTINCT row_id FROM bv),
tot AS (SELECT row_id, prediction AS class, round(sum(vote_weight), 6) AS total FROM bv
        WHERE prediction IS NOT NULL GROUP BY ALL),
b AS (SELECT row_id, class FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY total DESC, class) AS rn FROM tot) WHERE rn = 1)
SELECT rk.row_id, coalesce(b.class, 0)::INTEGER AS prediction FROM rk LEFT JOIN b USING (row_id)
