-- Every value of every data line, under its header name.
SELECT * EXCLUDE (is_data) FROM branch_cells WHERE is_data
