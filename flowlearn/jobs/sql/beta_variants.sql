-- Alternative betas of each boosting member's weighted error.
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
             WHERE v.prediction = brows.label GROUP BY v.member_id) c USING (member_id))
SELECT member_id::INTEGER AS member_id, epsilon,
       epsilon / (1.0 - epsilon) AS beta_ratio,
       5.0 * pow(epsilon, 4.0) * pow(2.71::DOUBLE, -pow(epsilon, 5.0)) AS beta_weibull_density,
       1.0 - pow(2.71::DOUBLE, -pow(epsilon, 5.0)) AS beta_weibull_cdf,
       sqrt(epsilon) AS beta_sqrt, pow(epsilon, 2.0) AS beta_square
FROM eps
