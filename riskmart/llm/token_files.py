"""Read and write token ids as flat files that a training job can memory-map.

A corpus is a folder of shards in ascending ``doc_id`` order. All numbers are little-endian:

    shard-N.tokens   unsigned 16 or 32-bit: the concatenated token ids of the shard's documents
    shard-N.offsets  unsigned 64-bit: the start offset of each document, then the final end offset
    shard-N.docs     signed 64-bit: the ``doc_id`` of each document
    manifest/        Parquet, one row per shard; ``base`` is the token count of all earlier shards

The manifest is written last, so a folder without one is incomplete.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.corpus import doc_id, map_batches, text_bytes
from riskmart.llm.texts import Texts, split_batches_by_bytes
from riskmart.llm.tokenizer import ENCODER_BLOCK_BYTES, Encoder, ids_to_binary
from riskmart.operators.ranks import running_totals
from riskmart.sources.folder import Folder
from riskmart.sources.workspace import temporary_materialization

_SHARD_FILE_SUFFIXES = ("tokens", "offsets", "docs")
_SHARD_SCHEMA = "shard int, id_width int, documents long, null_ids long, tokens long"
_IDS_PER_READ = 1 << 20


def _resolve_shard_path(folder: str, shard_id: int) -> tuple[FileSystem, str]:
    """Return a shard's file system and its path without the file extension."""
    path = f"{folder}/shard-{shard_id:06d}"
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _write_shard(
    folder: str, encode: Callable, id_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Stream one sorted partition to its shard files.

    Each task attempt writes to unique temporary paths and renames them on completion. All attempts
    of a task write identical bytes, so it does not matter which one finishes last.
    """
    shard_id = TaskContext.get().partitionId()
    fs, stem = _resolve_shard_path(folder, shard_id)
    temp_paths = {
        suffix: f"{stem}.{suffix}.{uuid.uuid4().hex}.draft"
        for suffix in _SHARD_FILE_SUFFIXES
    }
    num_docs = num_null_ids = num_tokens = 0
    with ExitStack() as stack:
        streams = {
            s: stack.enter_context(fs.open_output_stream(temp_paths[s]))
            for s in _SHARD_FILE_SUFFIXES
        }
        streams["offsets"].write(bytes(8))
        for block in split_batches_by_bytes(batches, "text", ENCODER_BLOCK_BYTES):
            token_ids, offsets = encode(Texts.of(block["text"]))
            streams["tokens"].write(token_ids.astype(f"<u{id_width}"))
            streams["offsets"].write((num_tokens + offsets[1:]).astype("<u8"))
            streams["docs"].write(block["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            num_docs += len(block)
            num_null_ids += block["doc_id"].null_count
            num_tokens += len(token_ids)
    for suffix, temp_path in temp_paths.items():
        fs.move(temp_path, f"{stem}.{suffix}")
    yield [[shard_id], [id_width], [num_docs], [num_null_ids], [num_tokens]]


def write_token_files(
    docs_df: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 0
) -> None:
    """Encode every text, append ``end_id``, and write the ids to a new or empty shared folder.

    Every row becomes a document, including duplicates; a null or empty text encodes to ``end_id``
    alone. Null document ids sort first, and ties are broken by a hash of the text. Empty input
    gives an empty corpus. Time is linear in the text length, and one task holds the whole text in
    memory, using about 20 times its size. Raises ``FileExistsError`` if the folder is not empty.
    """
    target = Folder(docs_df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    encoder = Encoder(tokenizer_path, end_id)
    id_width = 2 if encoder.largest_id() < 1 << 16 else 4
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts_df = docs_df.select(doc_id(), text_bytes().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shard,
        target.ensure(),
        encoder.per_worker(docs_df.sparkSession),
        id_width,
    )
    with temporary_materialization(
        map_batches(sorted_df, write_partition, _SHARD_SCHEMA)
    ) as shards_df:
        keyed_df = shards_df.withColumn("corpus", F.lit(0))
        totals_df = running_totals(keyed_df, ["corpus"], "shard", ["tokens"])
        base_offset = F.col("tokens_upto") - F.col("tokens")
        totals_df.select(*shards_df.columns, base_offset.alias("base")).write.parquet(
            f"{target.path}/manifest"
        )


def _open_input_file(fs: FileSystem, path: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote one for range reads."""
    is_local = isinstance(fs, LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_file(path)


def _read_shard(folder: str, manifest_row: dict) -> Iterator[list]:
    fs, stem = _resolve_shard_path(folder, manifest_row["shard"])
    id_width = manifest_row["id_width"]
    with ExitStack() as stack:
        tokens_file, offsets, docs_file = (
            stack.enter_context(_open_input_file(fs, f"{stem}.{s}"))
            for s in _SHARD_FILE_SUFFIXES
        )
        offsets = np.frombuffer(offsets.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        if (
            len(doc_ids) != manifest_row["documents"]
            or tokens_file.size() != manifest_row["tokens"] * id_width
        ):
            raise OSError(f"{stem} does not match its manifest")
        doc_ids = pa.array(
            doc_ids, mask=np.arange(len(doc_ids)) < manifest_row["null_ids"]
        )
        chunk_bounds = [
            *np.flatnonzero(np.diff(offsets[:-1] // _IDS_PER_READ, prepend=-1)),
            len(doc_ids),
        ]
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            chunk_offsets = offsets[start : end + 1]
            buffer = tokens_file.read_buffer(
                (chunk_offsets[-1] - chunk_offsets[0]) * id_width
            )
            token_ids = ids_to_binary(
                np.frombuffer(buffer, f"<u{id_width}"), chunk_offsets - chunk_offsets[0]
            )
            yield [
                doc_ids[start:end],
                manifest_row["base"] + chunk_offsets[:-1],
                np.diff(chunk_offsets),
                token_ids,
            ]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each stored document.

    ``start`` is the document's token offset in the corpus. ``token_ids`` is a binary column of
    little-endian unsigned 32-bit integers, regardless of the id width in the files.
    """
    folder_uri = Folder(spark, folder).uri()
    manifest_df = spark.read.parquet(f"{folder_uri}/manifest").filter("documents > 0")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for manifest_row in batch.to_pylist():
                yield from _read_shard(folder_uri, manifest_row)

    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1), "shard")
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
