-- Web activity in each of the ten months up to a label, pair by pair.
SELECT
    label,
    CAST(datediff('month', c.snapshot_date, l.snapshot_date) AS INTEGER) AS months_before,
    count(*) AS pairs,
    count(DISTINCT customer_id) AS customers,
    avg(clickstream_total) AS mean_total,
    stddev_samp(clickstream_total) AS stddev_total
FROM label_store l
JOIN clickstream_features c USING (customer_id)
WHERE clickstream_total IS NOT NULL AND months_before BETWEEN 0 AND 9
GROUP BY label, months_before
