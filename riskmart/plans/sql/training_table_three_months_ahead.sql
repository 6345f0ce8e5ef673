-- The headline columns of a training table whose features lead its labels by three months.
-- using pairs_three_months_apart as training_table
SELECT * FROM training_table_headline
