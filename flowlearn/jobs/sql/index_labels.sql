-- Label codes by descending count, ties by code point, null labels skipped.
SELECT label, n, (row_number() OVER (ORDER BY n DESC, label) - 1)::DOUBLE AS code
FROM (SELECT label, count(*) AS n FROM bot_flows WHERE label IS NOT NULL GROUP BY label)
