"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tickloom.llm.tables import COLUMNS
from tickloom.sources.tables import create_local_dataframe, table_path

SCHEMAS = {
    name: ", ".join(f"{col} {dtype}" for col, dtype in columns.items())
    for name, columns in COLUMNS.items()
}
ASCII_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PYTHON_OPERATORS = "Python|InArrow|InPandas"


def documents(spark, texts, ids=None):
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["documents"])


def generate_prose(seed, num_words=120):
    """Generate sentences of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("aeioubcfgjlnqvxz", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def write_corpus(spark, data_dir, **tables):
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def stored_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in COLUMNS:
            if (path := Path(table_path(data_dir, name))).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()
