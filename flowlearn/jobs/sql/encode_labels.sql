-- Exact class codes of known names; rows with unknown or null names are dropped.
SELECT row_id, label FROM (SELECT row_id, (CASE label_name WHEN 'ack' THEN 0 WHEN 'benign_traffic' THEN 1 WHEN 'scaner' THEN 2 WHEN 'syn' THEN 3 WHEN 'udp' THEN 4 WHEN 'udpplain' THEN 5 END)::INTEGER AS label FROM flow_samples) WHERE label IS NOT NULL
