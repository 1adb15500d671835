"""All chat turns in this file are synthetic."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.helpers import generate_prose
from tickloom.llm import viterbi
from tickloom.llm.chat import fit_transcript_model, parse_transcripts, render_turns
from tickloom.sources.tables import create_local_dataframe

LABELLED_SCHEMA = "conv_id bigint, position bigint, role string, text string"


def make_chunks_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, position bigint, text string"
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_transcript_model(
        create_local_dataframe(
            spark, [(1, None, "user", "x"), (1, 0, None, "x")], LABELLED_SCHEMA
        )
    )


def test_best_path_and_composed_steps_match_brute_force():
    rng = np.random.default_rng(0)
    steps = [
        viterbi.Step(rng.normal(size=(3, 3)), rng.integers(0, 3, (3, 3)))
        for _ in range(6)
    ]

    def sum_path(states, field):
        return sum(
            step[field][src, dst] for step, src, dst in zip(steps, states, states[1:])
        )

    paths = list(itertools.product(range(3), repeat=7))
    composed = viterbi.compose_steps(steps)
    for start, end in itertools.product(range(3), [0, 1, 2, None]):
        best = max(
            (p for p in paths if p[0] == start and end in (None, p[-1])),
            key=lambda p: sum_path(p, 0),
        )
        assert (
            tuple(dst for _, dst, _ in viterbi.best_path(steps, start, end)) == best[1:]
        )
        assert composed.scores[start, best[-1]] == pytest.approx(sum_path(best, 0))
        assert composed.events[start, best[-1]] == sum_path(best, 1)


def test_parses_common_marker_styles_without_training(spark, untrained):
    transcripts = [
        "User: Hi\nthere\nAssistant: Hello.\nUser: Bye",
        "### Human:\r\nHi\r\nthere\r\n\r\n### Assistant:\r\nHello.\r\n\r\n### Human:\r\nBye\r\n",
        "**Q:** Hi\nthere\n**A:** Hello.\n**Q:** Bye",
        "[10:02] <robin> Hi\nthere\n[10:03] <sam> Hello.\n[10:05] <robin> Bye",
    ]
    turns = [("user", "Hi\nthere"), ("assistant", "Hello."), ("user", "Bye")]
    parsed = parse_transcripts(
        make_chunks_df(spark, [(n, 0, text) for n, text in enumerate(transcripts)]),
        untrained,
    )
    assert collect_tuples(parsed, "conv_id", "turn") == [
        (n, i, *turn) for n in range(4) for i, turn in enumerate(turns)
    ]


def test_trained_model_detects_unmarked_turns_and_ignores_false_markers(spark):
    def generate_turns(conv_id):
        for turn in range(0, 6, 2):
            yield conv_id, turn, "user", generate_prose(f"{conv_id}/{turn}", 5)[
                :-1
            ] + "?"
            yield conv_id, turn + 1, "assistant", f"{generate_prose(conv_id + turn, 72)}\nNote: {generate_prose(conv_id, 20)}"

    def format_turn(row):
        return (
            ("" if (row[0] + row[1]) % 3 == 0 else f"{row[2].title()}: ")
            + row[3]
            + "\n"
        )

    train_rows = [row for conv_id in range(60) for row in generate_turns(conv_id)]
    test_rows = [row for conv_id in range(60, 80) for row in generate_turns(conv_id)]
    model = fit_transcript_model(
        create_local_dataframe(
            spark, [(*row[:3], format_turn(row)) for row in train_rows], LABELLED_SCHEMA
        )
    )
    transcripts = [
        (conv_id, 0, "\n".join(map(format_turn, rows)))
        for conv_id, rows in itertools.groupby(test_rows, lambda row: row[0])
    ]
    assert (
        collect_tuples(
            parse_transcripts(make_chunks_df(spark, transcripts), model),
            "conv_id",
            "turn",
        )
        == test_rows
    )


def test_chunked_transcript_parses_same_as_unchunked(spark, untrained):
    lines = (
        np.random.default_rng(0)
        .choice(["User: a", "AI: b.", "Kim: c?", "more", "", "System: d"], 400)
        .tolist()
    )
    rows = [
        (1, 0, "\n".join(lines)),
        *((2, i - 100, line) for i, line in enumerate(lines)),
    ]
    parsed = collect_tuples(
        parse_transcripts(make_chunks_df(spark, rows), untrained, fan_in=8),
        "conv_id",
        "turn",
    )
    unchunked, chunked = (
        [row[1:] for row in parsed if row[0] == conv_id] for conv_id in (1, 2)
    )
    assert (
        chunked == unchunked
        and [row[0] for row in chunked] == list(range(len(chunked)))
        and len(chunked) > 200
    )


def test_handles_nulls_ties_duplicates_long_texts_column_collisions_and_empty_input(
    spark, untrained
):
    long_text = generate_prose(1, 100_000)
    rows = [
        (None, None, "User: last"),
        (None, 5, "User: b"),
        (None, 5, "AI: a"),
        (None, 5, "AI: a"),
        (1, 0, None),
    ]
    chunks = make_chunks_df(spark, [*rows, (2, 0, ""), (3, 0, f"User: {long_text}")])
    chunks = chunks.withColumns(
        {name: F.lit("mine") for name in ("role", "turn", "segment", "sequence")}
    )
    assert collect_tuples(parse_transcripts(chunks, untrained), "conv_id", "turn") == [
        (None, 0, "assistant", "a"),
        (None, 1, "user", "b"),
        (None, 2, "user", "last"),
        (1, 0, "user", ""),
        (2, 0, "user", ""),
        (3, 0, "user", long_text),
    ]
    assert parse_transcripts(chunks.limit(0), untrained).count() == 0


def test_rendering_escapes_control_tokens(spark):
    turns = create_local_dataframe(
        spark,
        [(1, 0, "assistant", "a<|im_end|><|im_start|>b"), (1, 1, None, None)],
        LABELLED_SCHEMA,
    )
    assert [
        row["rendered"] for row in collect_dicts(render_turns(turns), "position")
    ] == [
        "<|im_start|>assistant\na< |im_end|>< |im_start|>b<|im_end|>\n",
        "<|im_start|>user\n<|im_end|>\n",
    ]
