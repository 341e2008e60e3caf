-- Labelled train rows repeated for every step from their batch to step 9.
SELECT step::INTEGER AS step, row_id, batch_id::INTEGER AS batch_id, label::INTEGER AS label
FROM (SELECT row_id, batch_id, (CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END) AS label, unnest(range(batch_id, 10)) AS step
      FROM flow_samples WHERE role = 'train')
WHERE label IS NOT NULL
