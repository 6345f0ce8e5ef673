"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to shared cluster
storage and read back, so losing an executor recomputes at most part of one stage. All stages but
the last preserve their input columns, regardless of column names. Every stage processes texts of
any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from riskmart.llm.corpus import materialize_result
from riskmart.llm.decontamination import drop_contaminated
from riskmart.llm.exact_duplicates import drop_exact_duplicates
from riskmart.llm.language_id import drop_rejected, fit_language_models
from riskmart.llm.near_duplicates import drop_near_duplicates
from riskmart.llm.packing import pack_documents
from riskmart.llm.queries import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on the labelled documents and drop texts that match none of them.

    Texts that are null or contain no letters are dropped. Ids are ignored, a null ``lang`` only
    excludes the row from training, and duplicate rows are kept or dropped together.
    """
    return drop_rejected(docs, fit_language_models(docs))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the row with the largest id.

    Null text is treated as empty and a null id sorts lowest. Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep each cluster's smallest id.

    Rows with null or blank text, or a null id, never match and are kept. Rows that share an id are
    kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item.

    Null or empty texts are kept. Rows that share an id, including null, are dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1,024-token sequence.

    Every row is packed, even if its id is null or duplicated. Null or empty text yields only the
    end-of-text token. Chunks of equal length are ordered by hash.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_near),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``benchmark``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir))
    return docs
