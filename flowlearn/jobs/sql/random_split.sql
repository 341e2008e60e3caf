-- 70/30 split by an md5-derived uniform number of the row id with seed 0.
SELECT row_id,
       CASE WHEN (('0x' || substr(md5('split/0:' || row_id::VARCHAR), 1, 13))::BIGINT + 0.5)
                 / 4503599627370496.0 < 0.7::DOUBLE THEN 0 ELSE 1 END::INTEGER AS part
FROM flow_samples
