-- Vote log with each predicted code mapped back to its class name.
SELECT DISTINCT row_id, member_id::INTEGER AS member_id, prediction,
       CASE prediction WHEN 0 THEN 'ack' WHEN 1 THEN 'benign_traffic' WHEN 2 THEN 'scaner'
                       WHEN 3 THEN 'syn' WHEN 4 THEN 'udp' WHEN 5 THEN 'udpplain' END AS label_name
FROM member_votes
