"""All PII and low-quality text in this file is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_dicts
from tests.llm.helpers import SCHEMAS, generate_prose, write_corpus
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        **{doc_id: generate_prose(doc_id) for doc_id in range(20)},
        20: generate_prose(20, 30_000),
        21: generate_prose(20, 30_000) + " Changed.",
        22: f"{generate_prose(22)}\n{generate_prose('exam', 12)}",
        23: f"{generate_prose(23)} Write to kim@example.org today.",
        24: "$$$ ".join(generate_prose(24).split()),
        25: None,
        26: "",
        None: generate_prose(27),
    }
    rows = [
        (doc_id, text, None, [None, "web"][(doc_id or 0) % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, benchmark=[("1", generate_prose("exam"))]
    )
    extra_columns = ("key", "row", "kept", "spans", "size", "fingerprint", "n_words")
    docs = create_local_dataframe(
        spark, [*rows, rows[0]], SCHEMAS["documents"]
    ).withColumns(dict.fromkeys(extra_columns, F.lit("mine")))

    columns, expected_ids = docs.columns, [*texts, 0]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(24, 25, 26), (0, 21), (22,), ()]
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.columns == columns
        assert sorted(
            (row["doc_id"] for row in collect_dicts(docs)), key=str
        ) == sorted(expected_ids, key=str)

    texts[23] = texts[23].replace("kim@example.org", "[EMAIL]")
    mixed_rows = collect_dicts(corpus_pipeline.mix(spark, docs, corpus_dir))
    for row in collect_dicts(docs) + mixed_rows:
        assert (row["text"], row["n_chars"]) == (
            texts[row["doc_id"]],
            len(texts[row["doc_id"]]),
        )
        assert {row[name] for name in extra_columns} == {"mine"}
    assert {row["epoch"] for row in mixed_rows} == {0, 1}


def test_pipeline_end_to_end_on_stored_tables(spark, small_data_dir):
    mixed_df = corpus_pipeline.run(spark, small_data_dir)
    text_counts = collect_dicts(
        mixed_df.groupBy("text").agg(
            F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")
        )
    )
    assert len(text_counts) > 100 and all(
        row["rows"] <= 2 and row["ids"] == 1 and "@" not in row["text"]
        for row in text_counts
    )


def test_cli_writes_report(spark, small_data_dir, tmp_path):
    main(
        [
            "url-verdicts",
            "--input",
            small_data_dir,
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    assert {
        row["verdict"]
        for row in collect_dicts(spark.read.parquet(str(tmp_path / "verdicts")))
    } == {"allow", "block"}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.page_texts,
        queries.personal_data,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.benchmark_overlap,
        queries.near_duplicates,
        queries.source_mix,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
