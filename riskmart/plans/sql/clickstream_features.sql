-- Silver web activity with its total, which is null unless all 20 measures are known.
SELECT
    *,
    if(
        list_count([*COLUMNS('^fe_')]) = 20, TRY_CAST(list_sum([*COLUMNS('^fe_')]) AS INTEGER), NULL
    ) AS clickstream_total
FROM silver_clickstream
