"""Merkle manifests: a root digest that identifies a dataset, with an inclusion proof for each row.

Every row is a leaf. Each source's leaves are sorted by id and form a tree with its own ``subroot``,
so two releases can be compared by source. The subroots, sorted by source with nulls first, form
the top-level tree with the ``root``. A manifest is a directory of Parquet tables that stores
digests but no document text.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.frames import quote_identifier, union_all
from riskmart.llm.corpus import (
    CheckpointFn,
    doc_id,
    materialize_result,
    checkpoint_scope,
)
from riskmart.llm.time_forward import (
    PROOF_TYPE,
    TreeShape,
    compute_root_from_proof,
    build_merkle_trees,
    number_leaves,
    build_merkle_proofs,
)
from riskmart.sources.folder import Folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_METADATA_FILE = "_manifest.json"
_ROWS, _SOURCES = "rows", "sources"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        text = F.col(quote_identifier(name)).cast("string")
        length_prefixed = F.concat(
            F.octet_length(text).cast("string"), F.lit(":"), text
        )
        return F.coalesce(length_prefixed, F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_tree_key() -> Column:
    """Return a non-null binary key that preserves the sort order of ``source``."""
    return F.coalesce(
        F.concat(F.lit(b"+"), _source_column().cast("binary")), F.lit(b"")
    ).alias("tree")


def _read_roots(spark: SparkSession, path: str, shape: TreeShape) -> DataFrame:
    all_nodes_df = union_all(
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes")
    )
    return all_nodes_df.filter(shape.is_root()).select(
        "tree", "end", "level", "size", "digest"
    )


def _write_trees(
    df: DataFrame,
    order_by: Sequence[str],
    path: str,
    shape: TreeShape,
    checkpoint: CheckpointFn,
) -> int:
    """Write the trees' leaves and internal nodes, and return the largest tree's leaf count."""
    number_leaves(checkpoint(df), order_by).write.parquet(f"{path}/leaves")
    leaves_df = df.sparkSession.read.parquet(f"{path}/leaves")
    max_leaves = leaves_df.agg(F.max("size")).first()[0] or 0
    build_merkle_trees(leaves_df, max_leaves, shape, checkpoint).write.parquet(
        f"{path}/nodes"
    )
    return max_leaves


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> "Manifest":
    """Scan the documents once and write their manifest to a new or empty directory.

    Nulls and empty strings hash differently, and a null source is treated as a separate source.
    Rows are sorted by id (nulls first), then by digest; duplicate rows each get their own leaf.
    Empty input produces a manifest with no root. Each text, regardless of length, takes a single
    SHA-256 pass in the JVM.
    """
    spark = docs.sparkSession
    digests_df = docs.select(
        _source_tree_key(),
        leaf_digest(fields).alias("digest"),
        doc_id(),
        _source_column(),
    )
    with checkpoint_scope() as checkpoint:
        max_leaves = _write_trees(
            digests_df, ["doc_id", "digest"], f"{path}/{_ROWS}", shape, checkpoint
        )
        subroots_df = _read_roots(spark, f"{path}/{_ROWS}", shape).select(
            F.lit(b"").alias("tree"),
            "digest",
            F.struct("tree", "end", "level", "size").alias("of"),
        )
        n_sources = _write_trees(
            subroots_df, ["of"], f"{path}/{_SOURCES}", shape, checkpoint
        )
    root = (
        _read_roots(spark, f"{path}/{_SOURCES}", shape).agg(F.max("digest")).first()[0]
    )
    max_tree_sizes = {_ROWS: max_leaves, _SOURCES: n_sources}
    metadata = {
        "root": root,
        "fields": list(fields),
        "shape": asdict(shape),
        "largest": max_tree_sizes,
    }
    Folder(spark, path).write_note(_METADATA_FILE, metadata)
    return Manifest(spark, path)


class Manifest:
    """A persisted manifest. Metadata is written last, so a partial write cannot be opened."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = Folder(spark, path).read_note(_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"no manifest at {path}")
        self.spark = spark
        self.path = path
        self.root: str | None = metadata["root"]
        self.fields: list[str] = metadata["fields"]
        self.shape = TreeShape(**metadata["shape"])
        self._largest = metadata["largest"]

    def _leaves(self, tree_dir: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{tree_dir}/leaves")

    def _prove(
        self, tree_dir: str, leaves_df: DataFrame, roots_df: DataFrame
    ) -> DataFrame:
        nodes_df = self.spark.read.parquet(f"{self.path}/{tree_dir}/nodes")
        return build_merkle_proofs(
            leaves_df, nodes_df, roots_df, self._largest[tree_dir], self.shape
        )

    def _with_proofs(self, leaves_df: DataFrame) -> DataFrame:
        """Build proofs top-down, from the root through the subroots to the given leaves."""
        root_df = _read_roots(self.spark, f"{self.path}/{_SOURCES}", self.shape)
        root_df = root_df.withColumn("proof", F.array().cast(PROOF_TYPE))
        subroots_df = self._prove(_SOURCES, self._leaves(_SOURCES), root_df)
        subroots_df = materialize_result(subroots_df.select("of.*", "digest", "proof"))
        proofs_df = self._prove(_ROWS, leaves_df, subroots_df)
        proofs_df = proofs_df.withColumnsRenamed({"digest": "leaf", "top": "subroot"})
        return proofs_df.withColumn("root", F.lit(self.root).cast("string"))

    def subroots(self) -> DataFrame:
        """Return the ``documents`` count and ``subroot`` for each ``source``."""
        source = F.expr(
            "CASE WHEN of.tree != X'' THEN string(substring(of.tree, 2)) END"
        )
        subroots_df = self._leaves(_SOURCES).select(source, "of.size", "digest")
        return subroots_df.toDF("source", "documents", "subroot")

    def proofs(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

        Includes all manifest rows, or only those whose id is in the single-column ``ids_df``.
        """
        leaves_df = self._leaves(_ROWS)
        if ids_df is not None:
            leaves_df = leaves_df.join(ids_df.toDF("doc_id"), "doc_id", "left_semi")
        proofs_df = self._with_proofs(leaves_df)
        return proofs_df.select("doc_id", "source", "leaf", "subroot", "root", "proof")

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, adding ``folded_root`` and ``verified`` to ``proofs``.

        Each manifest row is matched to an identical row in the copy, falling back to the row with
        the same id and the smallest digest. ``folded_root`` is the root recomputed from the match,
        or null if there is none, and the row is ``verified`` if it equals the manifest root. A
        modified row does not invalidate others, because proofs use the manifest's sibling digests.
        """
        join_key = F.struct(doc_id()).alias("key")
        with checkpoint_scope() as checkpoint:
            received_df = checkpoint(
                copy_df.select(join_key, leaf_digest(self.fields).alias("received"))
            )
            digests_df = checkpoint(
                received_df.select(F.col("received").alias("intact")).distinct()
            )
            min_digest_df = checkpoint(
                received_df.groupBy("key").agg(F.min("received").alias("received"))
            )
            manifest_df = self._leaves(_ROWS)
            joined_df = checkpoint(
                manifest_df.join(digests_df, F.col("digest") == F.col("intact"), "left")
            )
            joined_df = joined_df.select("*", join_key).join(
                min_digest_df, "key", "left"
            )
            matched_digest = F.coalesce("intact", "received").alias("presented")
            leaves_df = materialize_result(
                joined_df.select(*manifest_df.columns, matched_digest)
            )
        computed_root = compute_root_from_proof(
            F.col("presented"), F.col("proof")
        ).alias("folded_root")
        result_df = self._with_proofs(leaves_df).select(
            "doc_id", "source", "leaf", "subroot", "root", "proof", computed_root
        )
        return result_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, copy_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source`` and ``leaf`` for rows added or modified in the copy."""
        received_df = copy_df.select(
            doc_id(), _source_column(), leaf_digest(self.fields).alias("leaf")
        )
        manifest_df = self._leaves(_ROWS).select("digest")
        return received_df.join(
            manifest_df, F.col("leaf") == F.col("digest"), "left_anti"
        )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated by level, left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)
