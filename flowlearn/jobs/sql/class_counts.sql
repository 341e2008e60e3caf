-- Rows per batch, role and class code (null code for unknown names).
SELECT batch_id, role, (CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END)::INTEGER AS label, count(*) AS n FROM flow_samples GROUP BY ALL
