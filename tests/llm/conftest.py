"""Fixtures and helpers for building small, fully synthetic test corpora."""

import io
import random

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from riskmart.frames import create_literal_df
from riskmart.llm.corpus import _map_in_arrow
from riskmart.llm.texts import Texts
from tests.support import settings


def words(count: int, seed: int) -> list[str]:
    """Generate synthetic words. Different seeds produce disjoint vocabularies."""
    rng = random.Random(seed)
    return [f"w{seed}x{rng.randrange(10**6)}" for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"{w}~{i}" if i in positions else w for i, w in enumerate(text.split())
    )


# Syllables of synthetic languages. No model is trained on the last one.
SYLLABLES = {
    "north": "sk ve rd ho ta an ör".split(),
    "south": "la mi co ta an ri ñe".split(),
    "foreign": "qx жу zw ук pf".split(),
}


def generate_language_text(language: str, word_count: int, seed: int) -> str:
    rng = random.Random(seed)
    lengths = [rng.randint(1, 3) for _ in range(word_count)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def make_texts(*values) -> Texts:
    return Texts.of(pa.array(values, pa.binary()))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "A",
    "É é ÉTÉ été İ ß ẞ",
    "é É été ÉTÉ İ ß ẞ",
    "no break space 　 wide\x1cgroup \x85 next",
    "it's  two   spaces\n\n\nand 'll lines \n",
    "emoji 😀😀 and 中文没有空格 and \0 nul <|endoftext|> end",
    "x" * 5000,
    "same " * 300,
    "1234 5678 !!! ...",
]
EDGE_CASE_DOCS = list(enumerate(EDGE_CASE_TEXTS, start=1000))

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key row value name score start offset count word rejected training _text".split()
)


@pytest.fixture
def corpus(spark):
    """A factory that builds a DataFrame from (ID, text) pairs, with conflicting extra columns."""

    def build_corpus(docs, id_column="doc_id"):
        df = create_literal_df(spark, docs, f"{id_column} long, text string")
        return df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )

    return build_corpus


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins so that small tables use shuffle joins like large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


class _PackageOnlyPickler(cloudpickle.Pickler):
    def reducer_override(self, obj):
        module = getattr(obj, "__module__", None) or ""
        assert module.startswith("riskmart.llm") or not module.startswith(
            "riskmart"
        ), obj
        return super().reducer_override(obj)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Assert that task closures reference no ``riskmart`` code outside ``riskmart.llm``.

    The library may not be installed on the executors.
    """

    def checked_map_in_arrow(df, func, fields):
        _PackageOnlyPickler(io.BytesIO()).dump(func)
        return _map_in_arrow(df, func, fields)

    monkeypatch.setattr("riskmart.llm.corpus._map_in_arrow", checked_map_in_arrow)
