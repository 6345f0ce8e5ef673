-- The rows of customer_attributes that are dated on a snapshot, with their text unchanged.
SELECT * FROM (
    SELECT
        nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''),
        TRY_CAST(regexp_extract(
            snapshot_date, '^[ \t\r\n]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]00:00:00)?[ \t\r\n]*$', 1
        ) AS DATE) AS snapshot_date
    FROM customer_attributes
)
WHERE snapshot_date IN (SELECT snapshot_date FROM snapshots)
