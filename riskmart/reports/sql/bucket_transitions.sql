-- The chance of each move, pooled over all months.
SELECT *, moves / sum(moves) OVER (PARTITION BY from_bucket) AS chance
FROM (SELECT from_bucket, to_bucket, sum(loans) AS moves FROM roll_rates GROUP BY ALL)
