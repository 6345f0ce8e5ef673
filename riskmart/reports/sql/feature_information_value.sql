-- Weight of evidence per decile of each main feature, and its information value.
WITH binned AS (
    SELECT
        feature,
        outcome,
        CAST(if(
            value IS NULL,
            0,
            1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                // count(value) OVER (PARTITION BY feature)
        ) AS INTEGER) AS bin
    FROM main_feature_values
    WHERE feature <> 'label'
), bins AS (
    SELECT feature, bin, count(*) FILTER (outcome = 0) AS goods, count(*) FILTER (outcome = 1) AS bads
    FROM binned
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        (goods + 0.5::DOUBLE) / sum(goods + 0.5::DOUBLE) OVER (PARTITION BY feature) AS g,
        (bads + 0.5::DOUBLE) / sum(bads + 0.5::DOUBLE) OVER (PARTITION BY feature) AS b
    FROM bins
)
SELECT
    * EXCLUDE (g, b),
    ln(g / b) AS woe,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
