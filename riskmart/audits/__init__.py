"""Data quality checks on the feeds and on the tables built from them."""
