"""Queries that run the corpus operators on a directory of tables with production settings.

``data_dir`` contains ``documents.parquet`` and, for some queries, ``labels.parquet`` or
``benchmark.parquet``. Trained models are evaluated on a holdout fold excluded from training.
Where an operator returns token ids or lists, the query returns a digest of them instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import packing
from riskmart.llm.decontamination import find_contamination
from riskmart.llm.exact_duplicates import find_exact_duplicates
from riskmart.llm.filter_audit import audit_filters
from riskmart.llm.language_id import fit_language_models, identify_languages
from riskmart.llm.lm_scoring import score_documents
from riskmart.llm.manifest import proof_digest, write_manifest
from riskmart.llm.near_duplicates import find_near_duplicates
from riskmart.llm.quality import fit_quality_model, score_quality
from riskmart.llm.repeated_passages import remove_repeated_passages
from riskmart.llm.simhash import simhash_duplicates
from riskmart.llm.token_counts import count_tokens
from riskmart.llm.token_files import read_token_files, write_token_files
from riskmart.sources.workspace import create_workspace


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether a document is in ``fold``, by the CRC32 of its id. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on four fifths of the corpus."""
    docs = read_table(spark, data_dir)
    is_holdout = _in_fold(0, 5)
    predictions = identify_languages(
        docs, fit_language_models(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout, "lang_pred", "score", "cross_entropy", "rejected"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate component."""
    return find_near_duplicates(read_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir)
    is_holdout = _in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_quality(docs, model).select("doc_id", is_holdout, "score", "predicted")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    output_dir = create_workspace(spark, "tokens")
    write_token_files(read_table(spark, data_dir), output_dir)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's placement, replacing its token ids with a checksum before the shuffle."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    pieces = packing.tokenize_and_split(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return packing.pack_pieces(pieces, packing.estimate_group_count(docs))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in sequences of 1,024 tokens."""
    return packing_plan(read_table(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    docs = read_table(spark, data_dir)
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece tokenization."""
    return count_tokens(read_table(spark, data_dir))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model fit on six sevenths of the corpus."""
    return score_documents(read_table(spark, data_dir), ~_in_fold(2, 7))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component at Hamming distance <= 3."""
    return simhash_duplicates(read_table(spark, data_dir))


def verification_report(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Write a manifest for ``docs`` and verify each row of ``docs_copy`` against it."""
    manifest = write_manifest(docs, create_workspace(docs.sparkSession, "manifest"))
    proof_hash = proof_digest(F.col("proof")).alias("proof_sha256")
    return manifest.verify(docs_copy).select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per source at every step of every ordering."""
    return audit_filters(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
