"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de ki lo mu na re si to vu".split()
FUNCTION_WORDS = "the of and to in is that with".split()

# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row node salt words ids length score kept quality spans component_id offset piece toxic"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "İstanbul. ÉCOLE, Straße K ΟΔΟΣ. cafe\u0301. \u0301x ×. ÷,",
    "no\u00a0break \u2003 em\u0085 space\u00a0 \x1c \x00 nul\u3000 \n",
    "it's we'll 'tis .'s  two  spaces   \n\n  indented\r\n1234 5,6.7 a0b 0",
    "日本語のテキスト。 😀👩\u200d👩\u200d👧 <|endoftext|> <|startoftext|>",
    "line\nline\n\n \nline\r\nline",
    "a b c d e a b c d e a b c d e f g",
    "x" * 5001 + " " * 700 + "=" * 1003,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic sentences that pass every quality rule."""
    rng = random.Random(seed)

    def make_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    lines = (
        " ".join(map(make_word, range(20))).capitalize() + "."
        for _ in range(words // 20)
    )
    return "\n".join(lines)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering unusual and long texts, duplicate rows and keys, and null and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, prose(100, 60_000)),
        (101, prose(101)),
        (101, prose(101)),
        (102, prose(102)),
        (102, prose(103)),
        (None, prose(104)),
        (None, prose(102)),
        (-(2**63), prose(105)),
        (2**63 - 1, prose(106)),
    ]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of ``(doc_id, text)`` rows, plus columns that expose name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return pa.table(
        {**columns, **extra_columns, "odd.name": pa.nulls(len(rows), pa.int32())}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def write_data_dir(
    data_dir, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write documents and ``(doc_id, toxic)`` labels as Parquet and return the directory."""
    pq.write_table(
        make_documents_table(rows), data_dir / "documents.parquet", row_group_size=8
    )
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, label)) for label in labels], schema
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def read_rows(
    data_dir: str, table_name: str = "documents", value_col: str = "text"
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=["doc_id", value_col]
    )
    return list(zip(*table.to_pydict().values()))
