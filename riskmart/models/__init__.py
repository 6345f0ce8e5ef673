"""Loan default models trained with Spark MLlib on the training table, and customer segmentation."""
