-- Row weights after one reweighting by the boosting member at position 0, normalised to sum 1.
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
  SELECT bm.member_id, bm.position,
         least(greatest(1.0 - coalesce(c.n_correct, 0) / nrows.n, 1e-10), 1.0 - 1e-10) AS epsilon
  FROM bm CROSS JOIN nrows
  LEFT JOIN (SELECT v.member_id, count(*) AS n_correct FROM v JOIN brows USING (row_id)
             WHERE v.prediction = brows.label GROUP BY v.member_id) c USING (member_id)),
r AS (
  SELECT brows.row_id, coalesce(v0.prediction = brows.label, false) AS correct
  FROM brows LEFT JOIN (SELECT v.row_id, v.prediction FROM v JOIN bm USING (member_id) WHERE bm.position = 0) v0
  USING (row_id)),
e AS (SELECT least(greatest(count(*) FILTER (WHERE NOT correct)::DOUBLE / count(*), 1e-10), 1.0 - 1e-10) AS e,
             count(*)::DOUBLE AS n, count(*) FILTER (WHERE correct)::DOUBLE AS n_right FROM r)
SELECT r.row_id, r.correct,
       (CASE WHEN r.correct THEN (e.e / (1.0 - e.e)) / e.n ELSE 1.0 / e.n END)
         / ((e.n_right * (e.e / (1.0 - e.e)) + (e.n - e.n_right)) / e.n) AS w
FROM r CROSS JOIN e
