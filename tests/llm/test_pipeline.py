"""Test the pipeline and queries on the sample corpora."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskmart.llm import queries
from tests.llm import brute_force
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows, rows_of


def read_pairs(data_dir: str, table: str = "documents") -> list[tuple]:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns
    return sorted(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def test_pipeline_drops_same_rows_as_brute_force(spark, sample_dir, tmp_path):
    docs_df = queries.read_table(spark, sample_dir)
    # Synthetic rows with no letters or language label, plus one in a script no known language uses.
    edge_cases = (
        "(9001, NULL), (9002, ''), (NULL, '12 34'), (9004, repeat('жщ фыц ', 40))"
    )
    edge_cases = spark.sql(
        f"SELECT bigint(id) AS doc_id, text FROM VALUES {edge_cases} AS odd(id, text)"
    )
    docs_df = docs_df.unionByName(edge_cases, allowMissingColumns=True).unionByName(
        docs_df.filter("doc_id < 3")
    )
    docs_df = docs_df.unionByName(
        docs_df.filter("doc_id = 5").withColumn("doc_id", F.lit(None))
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    items_df = queries.read_table(spark, sample_dir, "benchmark")
    items_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    remaining = read_pairs(sample_dir)
    kept_ids = {row[0] for row in brute_force.exact_duplicates(remaining) if row[3]}
    remaining = [doc for doc in remaining if doc[0] in kept_ids]
    kept_ids = {row[2] for row in brute_force.similar_documents(remaining)}
    remaining = [doc for doc in remaining if doc[0] in kept_ids]
    contamination = brute_force.compute_contamination(
        remaining, read_pairs(sample_dir, "benchmark")
    )
    remaining = [doc for doc, row in zip(remaining, contamination) if not row[-1]]

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [
        (doc[0], len(ids))
        for doc, ids in zip(remaining, brute_force.token_ids(remaining))
    ]
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), expected)


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stage_preserves_schema_on_empty_input(spark, sample_dir, stage):
    docs_df = queries.read_table(spark, sample_dir).limit(0)
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs_df, sample_dir)
    assert result_df.collect() == [] and (
        stage == 4 or result_df.dtypes == docs_df.dtypes
    )


def test_token_file_and_benchmark_hit_checksums_match_brute_force(spark, sample_dir):
    docs = read_pairs(sample_dir)
    checksums = [
        zlib.crc32(brute_force.pack_ids(ids)) for ids in brute_force.token_ids(docs)
    ]
    token_files_df = queries.token_files(spark, sample_dir).orderBy("start")
    assert [row.ids_crc32 for row in token_files_df.collect()] == checksums
    contamination = brute_force.compute_contamination(
        docs, read_pairs(sample_dir, "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            brute_force.sha256(",".join(ids).encode()),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, ids, is_contaminated in contamination
    ]
    assert_same_rows(queries.benchmark_decontamination(spark, sample_dir), expected)


def test_packed_segment_checksums_match_brute_force(spark, sample_dir):
    docs = read_pairs(sample_dir)
    expected = [
        (
            doc_id,
            start,
            zlib.crc32(brute_force.pack_ids(ids[start : start + 1024])),
            len(ids),
        )
        for (doc_id, _), ids in zip(docs, brute_force.token_ids(docs))
        for start in range(0, len(ids), 1024)
    ]
    packed_df = queries.sequence_packing(spark, sample_dir)
    assert_same_rows(
        packed_df.select("doc_id", "start", "ids_crc32", "doc_tokens"), expected
    )


def held_out(result_df, fold: int, num_folds: int):
    """Return the held-out rows, asserting that they are exactly the rows of the given fold."""
    holdout_flags = rows_of(result_df.select("doc_id", "held_out"))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % num_folds == fold)
        for doc_id, is_held_out in holdout_flags
    )
    return result_df.filter("held_out")


@pytest.mark.parametrize(
    "query, fold, table, agrees",
    [
        (queries.language_id, (0, 5), "documents", "lang_pred = lang"),
        (queries.quality_scores, (1, 3), "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, larger_sample_dir, query, fold, table, agrees):
    labels_df = queries.read_table(spark, larger_sample_dir, table)
    eval_df = held_out(query(spark, larger_sample_dir), *fold).join(labels_df, "doc_id")
    [(row_count, accuracy)] = rows_of(
        eval_df.selectExpr("count(*)", f"avg(int({agrees}))")
    )
    assert row_count > 100 and accuracy > 0.97


def test_mixing_model_outperforms_unigram_baseline_on_held_out_text(
    spark, larger_sample_dir
):
    scores_df = held_out(queries.lm_scores(spark, larger_sample_dir), 2, 7)
    [(mixing_score, unigram_score)] = rows_of(
        scores_df.selectExpr("sum(score)", "sum(base_score)")
    )
    assert unigram_score < mixing_score < 0
