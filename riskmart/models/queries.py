"""Model entry points that run on a folder holding either a built datamart or the raw feeds.

Models and scores are stored in the shared workspace; use ``riskmart.models.jobs`` to store them
elsewhere. If the training data lacks either label class, no model is fit and the result is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.dates import SNAPSHOT_DATE, is_in_dates
from riskmart.frames import create_literal_df
from riskmart.models import segmentation
from riskmart.plans.datamart import TRAINING_TABLE, open_tables
from riskmart.sources.feeds import CLICKSTREAM
from riskmart.sources.tables import SnapshotTable
from riskmart.sources.workspace import create_workspace

_SCORES_SCHEMA = (
    "loan_id string, customer_id string, snapshot_date date, probability double"
)
_REASON_SCHEMA = "reason int, feature string, value string, contribution double"


def clickstream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by web activity."""
    return segmentation.segment_customers(
        open_tables(spark, data_dir).read(CLICKSTREAM.features)
    )
