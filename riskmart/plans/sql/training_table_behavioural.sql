-- The most used columns of the training table for running loans.
-- using behavioural_pairs as training_table
SELECT * FROM training_table_headline
