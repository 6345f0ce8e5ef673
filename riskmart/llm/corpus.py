"""Shared Spark utilities for the corpus operators: Arrow text mapping, joins and checkpointing."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmart.frames import quote_identifier
from riskmart.llm.texts import BLOCK_BYTES, Texts, split_batches_by_bytes
from riskmart.operators.skew import find_hot_keys, left_join_all
from riskmart.sources.workspace import materialize, scratch_tables

CheckpointFn = Callable[[DataFrame], DataFrame]

_TEXT_COLUMN = "_text"
_MAX_BITMAP_WORDS = 1 << 19
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes(text: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to pass them through without name collisions."""
    return F.struct(*map(quote_identifier, df.columns)).alias("row")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _PickleByValue:
    """Serializes a value with cloudpickle, including its class code, and unpickles as that value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even to executors that do not have this package."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, numpy arrays or lists, cast to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_memory() -> None:
    """Release unused memory to the OS, so a worker does not retain the peak of earlier tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _run_with_memory_release(
    run: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Use the system allocator so Arrow can reuse memory freed by numpy.
    pa.set_memory_pool(pa.system_memory_pool())
    release_memory()
    yield from run(batches)
    release_memory()


def _map_in_arrow(df: DataFrame, run: Callable, schema: StructType) -> DataFrame:
    """Run ``mapInArrow`` with 1 MB batches, unless the session already configures a batch size.

    Batch size does not affect results, but Spark's default batches of long texts use hundreds of
    megabytes of off-heap executor memory. The plan is evaluated lazily, after this function
    returns, so the setting cannot be restored.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "1m")
    return df.mapInArrow(partial(_run_with_memory_release, run), schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return _map_in_arrow(df, process_batches, output_schema)


def map_to_tables(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, Sequence]]],
    schemas: Mapping[str, str],
    checkpoint: CheckpointFn,
) -> list[DataFrame]:
    """Build several tables in one pass from a function that yields ``(table name, columns)``."""
    output_schema = StructType.fromDDL(
        ", ".join(f"{name} struct<{ddl}>" for name, ddl in schemas.items())
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for name, columns in func(batches):
            structs = to_record_batch(
                columns, pa.schema(arrow_schema.field(name).type)
            ).to_struct_array()
            yield [
                structs if f.name == name else pa.nulls(len(structs), f.type)
                for f in arrow_schema
            ]

    combined_df = checkpoint(map_batches(df, process_batches, output_schema))
    return [
        combined_df.where(F.col(name).isNotNull()).select(f"{name}.*")
        for name in schemas
    ]


def flat_map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    func: Callable[[Texts, pa.RecordBatch], Sequence],
    added_schema: str,
    *,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to blocks of whole texts without a shuffle. Null texts are treated as empty.

    ``func`` receives the texts and their passthrough columns. It returns the index within the
    block of each output row's text (``None`` for one row per text), followed by the columns of
    ``added_schema``.
    """
    input_df = docs.select(*passthrough_cols, text_bytes(text).alias(_TEXT_COLUMN))
    output_schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(added_schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _TEXT_COLUMN, block_bytes):
            text_indices, *columns = func(Texts.of(block[_TEXT_COLUMN]), block)
            passthrough = [
                col if text_indices is None else col.take(text_indices)
                for col in block.columns[:-1]
            ]
            yield to_record_batch([*passthrough, *columns], arrow_schema)

    return _map_in_arrow(input_df, process_batches, output_schema)


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    func: Callable[[Texts], Sequence],
    added_schema: str,
    **options,
) -> DataFrame:
    """Like ``flat_map_texts``, but ``func`` returns one value per text for each added column."""
    return flat_map_texts(
        docs,
        passthrough_cols,
        lambda texts, _: (None, *func(texts)),
        added_schema,
        **options,
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a materialized DataFrame to a table with one row per key, salting hot keys."""
    return left_join_all(
        df, [lookup_df], join_keys, find_hot_keys([df], join_keys), spread_by
    )


def add_id_prefilter(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a ``maybe_listed`` flag that is false only if ``doc_id`` is not in single-column ``ids``.

    Broadcasts a bitmap of at most half a million 64-bit words, regardless of the number of ids.
    This lets a downstream join avoid shuffling most of the texts that cannot match.
    """
    id_hash = F.xxhash64(doc_id())
    word_index = F.pmod(F.shiftright(id_hash, 6), _MAX_BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
    )
    bitmap_df = (
        ids.toDF("doc_id")
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined_df = docs.withColumn("word", word_index).join(
        F.broadcast(bitmap_df), "word", "left"
    )
    maybe_listed = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.select(*docs.columns, maybe_listed.alias("maybe_listed"))


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is not in single-column ``ids``, preserving all columns.

    The anti join is null-safe: a null id matches another null id.
    """
    keyed_df = docs.select(F.struct(doc_id()).alias("key"), row_as_struct(docs))
    excluded_keys = ids.toDF("doc_id").select(F.struct(doc_id()).alias("key"))
    return keyed_df.join(excluded_keys, "key", "left_anti").select("row.*")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends. Plans and results are unaffected.

    Otherwise the files of all steps accumulate until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. It is kept until the application ends."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def checkpoint_scope() -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to shared storage and reads it back.

    After an executor loss, only the current step is recomputed. Checkpoints are deleted on exit.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        with _shuffle_cleanup(df.sparkSession):
            return write_table(df)

    with scratch_tables() as write_table:
        yield checkpoint
