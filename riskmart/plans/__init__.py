"""Batch jobs that build and maintain the stored datamart."""
