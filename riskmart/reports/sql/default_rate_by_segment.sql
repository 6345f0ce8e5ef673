-- Default rates by three dimensions, with all subtotals.
SELECT
    coalesce(ages, 'all') AS age_group,
    coalesce(mix, 'all') AS credit_mix,
    coalesce(has_payday, 'all') AS payday,
    count(*) AS row_count,
    count(*) FILTER (label = 1) AS defaults,
    defaults / row_count AS default_rate
FROM (
    SELECT
        label,
        coalesce(age_group, 'unknown') AS ages,
        coalesce(['Bad', 'Standard', 'Good'][credit_mix_score + 1], 'unknown') AS mix,
        coalesce(['no', 'yes'][has_payday_loan + 1], 'unknown') AS has_payday
    FROM training_table
)
GROUP BY CUBE (ages, mix, has_payday)
HAVING row_count > 0
