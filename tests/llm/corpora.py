"""Small synthetic corpora and helpers for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.inputs import local_table
from tests.support import get_physical_plan

VOCABULARY = [
    f"{stem}{n}" for stem in ("w", "Über", "语", "longer-than-eight") for n in range(60)
]
WHITESPACE_SEPARATORS = [" "] * 12 + ["  ", "\n", "\t", " \r\n", "\x0b", "\x0c"]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    "block",
    "stowed",
    "row_hash",
    "spans",
    "words",
    "key",
    "shard",
    "_salt",
    "a.b",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words separated by mixed whitespace."""
    return "".join(
        rng.choice(VOCABULARY) + rng.choice(WHITESPACE_SEPARATORS)
        for _ in range(num_words)
    ).rstrip()


def generate_corpus_with_duplicates(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate documents with shared passages, repetition, nulls, and duplicate texts and IDs."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, num_words) for num_words in (3, 7, 19, 20, 21, 33, 60)
    ]
    texts = []
    for _ in range(60):
        segments = [
            rng.choice([*passages, *[generate_text(rng, rng.randrange(30))] * 7])
            for _ in range(4)
        ]
        texts.append(" ".join(segments))
    texts += rng.choices(texts, k=10) + passages * 2
    texts += [
        None,
        None,
        "",
        "",
        " \n ",
        "a " * 70,
        "a " * 25,
        "ab" * 200,
        "b" + "ab" * 40,
    ]
    texts += [
        "\0" * 60,
        "\0" * 55 + "x",
        "x\xa0y " * 30,
        "é" * 40 + "è",
        "ê" + "é" * 40 + "ë",
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    rows = list(zip(ids, texts, strict=True))
    unique_text = generate_text(rng, 40)
    rows += [
        (2**62, unique_text),
        (2**62, unique_text),
        (2**62, f"moved {unique_text}"),
        rows[0],
        rows[1],
    ]
    rows += [
        (None, passages[-1]),
        (None, generate_text(rng, 25)),
        (None, None),
        (ids[2], texts[3]),
    ]
    rng.shuffle(rows)
    return rows


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return local_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(
    df: DataFrame, but: tuple[str, ...] = ()
) -> None:
    """Assert that ``with_conflicting_columns`` values are intact, ignoring columns in ``but``."""
    rows = df.collect()
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in but
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, cross joins or nested loop joins."""
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
