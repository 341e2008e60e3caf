-- Every row three times, tagged copy 0 to 2.
SELECT bot_flows.*, c.copy::INTEGER AS copy FROM bot_flows CROSS JOIN (SELECT unnest(range(3)) AS copy) c
