"""Test the Merkle manifest against reference trees built level by level in memory."""

import pytest
from pyspark.sql import functions as F

from riskmart.frames import create_literal_df
from riskmart.llm import queries
from riskmart.llm.manifest import Manifest, proof_digest, write_manifest
from riskmart.llm.time_forward import TreeShape, compute_root_from_proof
from tests.llm import brute_force
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES, EDGE_CASE_DOCS
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture
def table(spark):
    column_names = [
        *CONFLICTING_COLUMN_NAMES,
        "tree",
        "digest",
        "end",
        "level",
        "size",
        "proof",
        "leaf",
        "root",
    ]
    extra_columns = [f"'extra' AS `{name}`" for name in column_names]
    return lambda rows: create_literal_df(spark, rows, SCHEMA).selectExpr(
        "*", *extra_columns
    )


def make_source_rows(source_sizes):
    """Build synthetic rows for sources of the given sizes, with IDs interleaved across sources."""
    return [
        (
            row_index * len(source_sizes) + source_index,
            source,
            "en",
            6,
            f"Text {row_index}",
        )
        for source_index, (source, size) in enumerate(source_sizes.items())
        for row_index in range(size)
    ]


def report(verification_df):
    proof = proof_digest(F.col("proof"))
    return verification_df.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(16, 1), TreeShape(3, 2)], ids=str
)
def test_manifest_matches_brute_force_at_boundary_tree_sizes(
    table, tmp_path, shuffled, shape
):
    source_sizes = {
        None: 2,
        "": 1,
        "a": 16,
        "B": 17,
        "é": 256,
        "～": 257,
        "😀": 9,
        "z": 82,
        "b": 4100,
    }
    rows = make_source_rows(source_sizes | {f"one{index}": 1 for index in range(8)})
    modified_rows = [(*row[:4], "changed") if row[0] % 7 == 0 else row for row in rows]
    manifest = write_manifest(table(rows[::-1]), str(tmp_path), shape=shape)
    expected = brute_force.verify_copy(rows, modified_rows, shape.fanout)
    assert_same_rows(report(manifest.verify(table(modified_rows))), expected)
    assert manifest.root == expected[0][3]
    assert {
        (source, size) for source, size, _ in rows_of(manifest.subroots())
    } > source_sizes.items()


def test_handles_edge_case_duplicate_and_very_long_rows(table, any_mode):
    rows = [
        *((doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_DOCS),
        *[(5, "odd", "-", 1, "same")] * 3,
        (5, "odd", "", -1, "other"),
        (None, "odd", "en", 0, "no id"),
        (None, None, None, None, None),
        (-2, "long", "en", 5_000_000, "é" * 5_000_000),
    ]
    result_df = queries.verification_report(table(rows), table(rows))
    assert_same_rows(result_df, brute_force.verify_copy(rows, rows))


@pytest.mark.parametrize("size", [0, 1])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(
    table, tmp_path, size
):
    rows = make_source_rows({"only": size})
    manifest = write_manifest(table(rows), str(tmp_path))
    assert_same_rows(
        report(manifest.verify(table(rows))), brute_force.verify_copy(rows, rows)
    )
    assert manifest.root == (brute_force.compute_leaf_hash(rows[0]) if rows else None)


def test_reopened_manifest_detects_deleted_modified_and_inserted_rows(
    spark, table, tmp_path
):
    rows = make_source_rows({"a": 40, "b": 40})
    write_manifest(table(rows), str(tmp_path))
    manifest = Manifest(spark, str(tmp_path))
    modified_df = table(
        [(*rows[1][:4], "changed"), *rows[2:], (999, "b", "en", 3, "new")]
    )
    failed_df = manifest.verify(modified_df).filter("NOT verified")
    assert rows_of(failed_df.select("doc_id", F.isnull("folded_root"))) == [
        (0, True),
        (2, False),
    ]
    assert rows_of(manifest.unlisted(modified_df).select("doc_id")) == [(2,), (999,)]

    proofs_df = manifest.proofs(
        create_literal_df(spark, [(0,), (33,), (78,), (999,)], "id long")
    )
    roots_df = proofs_df.select(
        "doc_id", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    assert_same_rows(roots_df, [(doc_id, manifest.root) for doc_id in (0, 33, 78)])
    assert "Exchange" not in get_physical_plan(manifest.proofs()).split("MapInArrow")[0]


def test_opening_manifest_without_metadata_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path))


def test_sample_corpus_verification_matches_brute_force(spark, larger_sample_dir):
    sql = "SELECT doc_id, source, lang, n_chars, text FROM documents"
    rows = run_sql(larger_sample_dir, sql).fetchall()
    docs_df = queries.read_table(spark, larger_sample_dir)
    assert_same_rows(
        queries.verification_report(docs_df, docs_df),
        brute_force.verify_copy(rows, rows),
    )
