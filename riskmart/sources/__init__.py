"""Data sources and sinks: feed definitions, CSV files and snapshot tables."""
