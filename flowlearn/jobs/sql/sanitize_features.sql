-- Feature 0 zeroed, every other feature made absolute (width kept).
SELECT row_id, list_transform(x, lambda v, i: CASE WHEN i = 1 THEN 0.0::DOUBLE ELSE abs(v) + 0.0 END) AS x
FROM flow_samples
