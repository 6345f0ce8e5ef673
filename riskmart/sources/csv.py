"""Read and write CSV with a header row, comma delimiters, double quotes and backslash escapes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from riskmart.frames import run_concurrently, quote_identifier

READER_OPTIONS = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}
"""Default CSV reader options for batch and streaming jobs. Sources can override them.

Any line ending is accepted, and large files are split across tasks. The job fails on a header
mismatch, which would misalign values, and on records with too few or too many fields. A quoted
line break produces such a malformed record, so files that contain them need ``multiLine``.
"""

_MULTI_LINE_OPTIONS = {"multiLine": "true", "lineSep": "\n"}
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, directory or glob, with any Spark CSV reader options it needs."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, infer_types: bool = False) -> DataFrame:
        """Read the CSV using its header. All columns are strings unless ``infer_types`` is set.

        Schema inference needs a second pass, and one dirty value makes a column fall back to string.
        """
        options = {**READER_OPTIONS, "inferSchema": infer_types, **self.options}
        return spark.read.options(**options).csv(str(self.path))


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips exactly, including whitespace."""
    return df.write.format("csv").options(
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def get_reader_options(df: DataFrame) -> Mapping[str, str]:
    """Return the options for reading back ``csv_writer(df)`` output; empty if it is splittable."""
    row_text = F.concat_ws(
        "", *(F.col(quote_identifier(name)).cast("string") for name in df.columns)
    )
    return (
        {}
        if df.filter(row_text.contains("\n") | row_text.contains("\r")).isEmpty()
        else _MULTI_LINE_OPTIONS
    )


def export_csv(df: DataFrame, path: str, *, gzip: bool = False) -> CsvSource:
    """Export a DataFrame as CSV files in a new directory.

    Gzip files are not splittable, so each is capped at one million rows.
    """
    writer = csv_writer(df).options(**(_GZIP_OPTIONS if gzip else {}))
    jobs = [lambda: writer.save(path), lambda: get_reader_options(df)]
    return CsvSource(path, run_concurrently(df.sparkSession, jobs)[1])
