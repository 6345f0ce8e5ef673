"""Parse branch CSV files, each with its own column layout, from a DataFrame of text lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.functions.csv_fields import (
    common_type,
    field_at,
    narrowest_type,
    split_fields,
)
from riskmart.functions.features import recode
from riskmart.sources.feeds import FEEDS, Feed
from riskmart.sources.workspace import Materializer, materialize

OK = "ok"
MISSING_COLUMNS = "missing_columns"
UNKNOWN_FEED = "unknown_feed"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"

Layouts = Mapping[str, Sequence[str]]
"""A file's required columns, keyed by its declared feed name."""

FEED_LAYOUTS: Layouts = {feed.name: feed.columns for feed in FEEDS}

LINES_PER_BLOCK = 200_000
"""Lines are joined to their header per block, so a large file is not skewed onto a single task."""

_BLOCK_KEY = ["file_id", "block"]


def scan_lines(text_df: DataFrame, feed_name: str) -> DataFrame:
    """Tag each row of a batch or streaming text source with its file, input split and feed."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.lit(feed_name).alias("feed"),
        F.col("value").alias("line_text"),
    )


def number_lines(
    scanned_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Add the line numbers ``BranchFiles`` expects to fully scanned files. Paths are the file IDs.

    A large file is read in splits by multiple tasks. Lines are numbered within each split, then
    offset by the line counts of the preceding splits. They are materialized first because a
    rescan may produce different splits if executors have been added or removed.
    """
    split_key = ["file_id", "split"]
    lines = materializer(
        scanned_df.withColumn("place", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*split_key, (cumulative_lines - F.col("last_place")).alias("shift"))
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    return lines.join(materializer(offsets), split_key).select(
        "file_id", line_no, "feed", "line_text"
    )


def read_lines(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Read a feed's files as numbered lines."""
    return number_lines(scan_lines(spark.read.text(str(path)), feed_name))


def _is_data_line() -> Column:
    return F.col("line_no") > F.col("header_line_no")


def _validate_header(required: Column) -> dict[str, Column]:
    """Return expressions that validate a file's ``header`` against its feed's required columns."""
    actual = F.array_remove("header", "")
    missing = F.array_except(required, actual)
    extra = F.array_except(actual, required)
    status = F.when(required.isNull(), UNKNOWN_FEED).when(
        F.size(missing) > 0, MISSING_COLUMNS
    )
    return {
        "status": status.otherwise(OK),
        "missing_columns": F.concat_ws(",", F.sort_array(missing)),
        "extra_columns": F.concat_ws(",", F.sort_array(extra)),
    }


class BranchFiles:
    """Parses a DataFrame of ``file_id``, ``line_no``, ``feed`` and ``line_text``.

    Blank lines are skipped, and each file's first non-blank line is its header. The headers are
    extracted once and materialized. If they are small enough, Spark broadcasts them and the lines
    are not shuffled.
    """

    def __init__(
        self,
        lines: DataFrame,
        lines_per_block: int = LINES_PER_BLOCK,
        layouts: Layouts = FEED_LAYOUTS,
        materializer: Materializer = materialize,
    ):
        columns_by_feed = {feed: F.lit(list(names)) for feed, names in layouts.items()}
        self._required = recode(F.col("feed"), columns_by_feed)
        non_blank_lines = lines.filter(F.trim("line_text") != "").withColumn(
            "block", F.expr(f"line_no div {lines_per_block:d}")
        )
        first_lines = non_blank_lines.groupBy(*_BLOCK_KEY).agg(
            F.min(F.struct("line_no", "feed", "line_text")).alias("first")
        )
        header_line = F.min("first").over(Window.partitionBy("file_id"))
        self._lines = non_blank_lines.drop("feed")
        self._headers = materializer(
            first_lines.withColumn("top", header_line).select(
                *_BLOCK_KEY,
                "top.feed",
                F.col("top.line_no").alias("header_line_no"),
                split_fields(F.lower("top.line_text")).alias("header"),
                (F.col("first.line_no") == F.col("top.line_no")).alias("holds_header"),
            )
        )

    def _split(self, headers: DataFrame) -> DataFrame:
        """Join the lines, including header lines, to ``headers`` and split them into ``fields``."""
        lines = self._lines.join(headers, _BLOCK_KEY)
        return lines.withColumn("fields", split_fields(F.col("line_text")))

    def _cells(self) -> DataFrame:
        exploded_header = F.posexplode("header").alias("index", "column_name")
        cells = self._split(self._headers).select("*", exploded_header)
        return cells.withColumns(
            {
                "position": F.col("index") + 1,
                "value": field_at(F.col("fields"), F.col("index")),
            }
        )

    def values(self) -> DataFrame:
        """Return one row per data line and header field. Extra fields are dropped."""
        cells = self._cells().filter(_is_data_line())
        return cells.select("file_id", "line_no", "position", "column_name", "value")

    def column_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values of each column in each file."""
        value_type = F.col("fit")
        return (
            self._cells()
            .withColumn("fit", F.when(_is_data_line(), narrowest_type(F.col("value"))))
            .groupBy("file_id", "position", "column_name")
            .agg(
                common_type(F.min(value_type), F.max(value_type)).alias(
                    "inferred_type"
                ),
                F.count(value_type).alias("non_null"),
            )
        )

    def header_verdicts(self) -> DataFrame:
        """Return each file's status and its missing and extra columns, based on the header only."""
        validation_cols = _validate_header(self._required)
        headers = self._headers.filter("holds_header").withColumns(validation_cols)
        return headers.select("file_id", "feed", *validation_cols)

    def check(self) -> DataFrame:
        """Return the header validation results with each file's data and ragged line counts."""
        header_widths = self._headers.select(
            *_BLOCK_KEY, "header_line_no", F.size("header").alias("width")
        )
        line_counts = (
            self._split(header_widths)
            .groupBy("file_id")
            .agg(
                F.count_if(_is_data_line()).alias("data_lines"),
                F.count_if(F.size("fields") != F.col("width")).alias("ragged_lines"),
            )
        )
        return self.header_verdicts().join(line_counts, "file_id")

    def records(self) -> DataFrame:
        """Return each data line with its ``feed``, its ``fields`` and any error in ``fault``.

        ``fault`` is the file's status if the header is invalid, or else a field count mismatch
        with the header. ``at`` holds the index in ``fields`` of each feed column; for duplicate
        column names, the first occurrence is used.
        """
        field_indices = F.transform(
            self._required, lambda name: F.array_position("header", name) - 1
        )
        file_layouts = self._headers.select(
            *_BLOCK_KEY,
            "feed",
            "header_line_no",
            _validate_header(self._required)["status"].alias("status"),
            F.size("header").alias("width"),
            field_indices.cast("array<int>").alias("at"),
        )
        status = F.col("status")
        field_count_diff = F.size("fields") - F.col("width")
        error = F.when(status != OK, status).when(field_count_diff < 0, TOO_FEW_FIELDS)
        error = error.when(field_count_diff > 0, TOO_MANY_FIELDS).alias("fault")
        lines = self._split(file_layouts).filter(_is_data_line())
        return lines.select(
            "file_id", "line_no", "feed", "line_text", "fields", "at", error
        )

    def rows_of(self, feed: Feed) -> DataFrame:
        """Return the data rows of the feed's valid files, resolving columns by header name."""
        is_valid = _validate_header(self._required)["status"] == OK
        valid_headers = self._headers.filter((F.col("feed") == feed.name) & is_valid)
        field_indices = F.array(
            *(F.array_position("header", name) - 1 for name in feed.columns)
        )
        file_layouts = valid_headers.select(
            *_BLOCK_KEY, "header_line_no", field_indices.cast("array<int>").alias("at")
        )
        value_cols = [
            field_at(F.col("fields"), F.col("at")[index]).alias(name)
            for index, name in enumerate(feed.columns)
        ]
        return (
            self._split(file_layouts)
            .filter(_is_data_line())
            .select("file_id", "line_no", *value_cols)
        )
