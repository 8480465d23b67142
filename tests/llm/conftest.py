import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    """others row_key content words lines statistics removed cleaned kept blob_id
    secrets fingerprint anchors spans personal_data has_clue redacted role document score ids serial
    first n_words a.b c`d""".split()
)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts or (id, text) pairs.

    The DataFrame has extra columns whose names collide with the operators' internal columns.
    """

    def make_documents(
        *docs: str | None | tuple, source: list[str | None] | None = None
    ) -> DataFrame:
        pairs = [
            doc if isinstance(doc, tuple) else (n, doc) for n, doc in enumerate(docs)
        ]
        texts = [text for _, text in pairs]
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(source or [None] * len(pairs), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
        }
        extra_columns = (F.lit("mine").alias(name) for name in CLASHING_NAMES)
        return (
            spark.createDataFrame(pa.table(columns))
            .repartition(3)
            .select("*", *extra_columns)
        )

    return make_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case (id, text) rows.

    Covers null, empty, blank, non-ASCII and very long texts, null ids, and duplicate ids and rows.
    """
    long_text = "\n".join(
        " ".join(f"w{n * m % 997}" for m in range(60)) for n in range(1500)
    )
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "﻿😀 ÄÖ İ Straße ΟΔΟΣ \x1c\x00 é ́x\x85y"),
        (-5, long_text),
        (-6, "The same row is here twice."),
        (-6, "The same row is here twice."),
        (-7, "One id,"),
        (-7, "two different texts."),
        (None, "No id at all."),
        (None, None),
    ]


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes DataFrames as Parquet tables in a temporary directory."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        return str(tmp_path / "tables")

    return write_tables
