-- The labels of both labelled tables at 60 days past due.
-- using strict_label_store as label_store
SELECT * FROM labelled_rows
