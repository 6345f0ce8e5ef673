"""Queries that replay the streaming jobs over a directory of raw feeds in an isolated datamart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskmart.dates import MonthsFrom, collect_distinct_dates, get_history_months
from riskmart.frames import run_concurrently
from riskmart.operators.assembly import FEATURE_STORE_VIEW, TRAINING_VIEW
from riskmart.operators.ingest import select_snapshots
from riskmart.plans import stages
from riskmart.plans.datamart import read_raw
from riskmart.plans.queries import create_datamart
from riskmart.sources.csv import get_reader_options
from riskmart.sources.feeds import CUSTOMER_FEEDS, FINANCIALS, LOANS, Feed

_CUSTOMER_FEATURE_TABLES = [feed.features for feed in CUSTOMER_FEEDS]
