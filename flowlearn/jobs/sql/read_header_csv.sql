-- Header names and raw statistic texts in header order.
SELECT source_file, line_no,
       ['pkt_seq', 'dur_stddev', 'conn_in_src', 'dur_min', 'state_no', 'dur_mean', 'conn_in_dst', 'drop_rate',
        'send_rate', 'dur_max'] AS feature_names,
       [pkt_seq, dur_stddev, conn_in_src, dur_min, state_no, dur_mean, conn_in_dst, drop_rate, send_rate, dur_max] AS raw_features, label
FROM bot_flows
