"""Risk reports on the loan book, its labels and its features."""
