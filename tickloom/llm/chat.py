"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model and Viterbi decoding.

Each line's hidden state is a role and a phase: turn start, continuation or blank. The observations are the line's
speaker marker and surface features. A turn can therefore start without a marker or with an unknown speaker name,
and a prefix such as "Note:" does not necessarily start one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import viterbi
from tickloom.llm.frames import bind_once, text_or_empty
from tickloom.models.shipping import ship_package
from tickloom.sources.scratch import materialize

# Common speaker names for each role.
ROLE_ALIASES = {
    "user": ("user", "human", "customer", "client", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
    "system": ("system", "instruction", "instructions", "context"),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_NAME = r"\p{L}[\p{L}\p{N}_]{0,19}"
# Matches "### Name:", "**Name:**", "[Name]", "<Name>" or "Name:", optionally preceded by a time of day.
_MARKER = rf"^(?:\[\d\d?:\d\d(?::\d\d)?\] )?(?:#{{1,4}} {_NAME}:|\*\*{_NAME}:\*\*|\[{_NAME}\]:?|<{_NAME}>|{_NAME}:)(?: |\z)"
_LENGTH_BIN_EDGES = (0, 20, 80, 320)
# Line features: speaker (none, unknown or a role), length bin, initial capital, and final punctuation.
_FEATURE_CARDINALITIES = (len(ROLES) + 2, len(_LENGTH_BIN_EDGES) + 1, 2, 3)

_OPENS, _CONTINUES, _BLANK = _PHASES = range(3)
# State 0 is the start state, followed by one state per (role, phase) pair.
_NUM_STATES = 1 + len(ROLES) * len(_PHASES)
_STATE_ROLE, _STATE_PHASE = np.divmod(np.arange(_NUM_STATES) - 1, len(_PHASES))
_OPENS_TURN = np.tile(_STATE_PHASE == _OPENS, (_NUM_STATES, 1)).astype(np.int64)
# Scores are quantized to this unit so that sums are exact and independent of how a transcript is chunked.
_SCORE_UNIT = 2.0**-16


def _encode_speaker(marker: Column) -> Column:
    alias_to_code = {
        alias: code
        for code, aliases in enumerate(ROLE_ALIASES.values(), start=2)
        for alias in aliases
    }
    lookup = F.create_map(
        *(F.lit(value) for pair in alias_to_code.items() for value in pair)
    )
    return F.when(marker == "", 0).otherwise(
        F.coalesce(lookup[F.lower(F.regexp_extract(marker, _NAME, 0))], F.lit(1))
    )


def _parse_lines() -> Column:
    """Parse each line of ``text`` into a ``marker``, the remaining ``body`` and a ``symbol`` encoding its features."""

    def parse_line(line: Column, marker: Column) -> Column:
        body = F.substr(line, F.length(marker) + 1)
        num_bytes = F.octet_length(F.trim(body))
        first_char = F.left(body, F.lit(1))
        last_char = F.right(body, F.lit(1))
        features = (
            _encode_speaker(marker),
            sum((num_bytes > edge).cast("int") for edge in _LENGTH_BIN_EDGES),
            (first_char != F.lower(first_char)).cast("int"),
            F.when(last_char == "?", 2).when(last_char.isin(".", "!"), 1).otherwise(0),
        )
        symbol = F.lit(0)
        for feature, cardinality in zip(features, _FEATURE_CARDINALITIES):
            symbol = symbol * cardinality + feature
        return F.struct(
            marker.alias("marker"), body.alias("body"), symbol.alias("symbol")
        )

    lines = F.split(text_or_empty(), r"\r?\n")
    return F.transform(
        lines,
        lambda line: bind_once(
            F.regexp_extract(line, _MARKER, 0), lambda marker: parse_line(line, marker)
        ),
    )


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: transitions indexed by (state, next state) and emissions by (symbol, state)."""

    transitions: np.ndarray
    emissions: np.ndarray

    def steps(self, symbols: Sequence[int]) -> Iterator[viterbi.Step]:
        return (
            viterbi.Step(self.transitions + self.emissions[symbol], _OPENS_TURN)
            for symbol in symbols
        )


def _log_probabilities(counts: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return (
            np.round(np.log(counts / counts.sum(axis, keepdims=True)) / _SCORE_UNIT)
            * _SCORE_UNIT
        )


def _estimate_model(
    transition_counts: np.ndarray, emission_counts: np.ndarray
) -> TranscriptModel:
    """Estimate the HMM from counts, with pseudocounts favouring alternating turns that start with a role's name."""
    is_start = _STATE_PHASE == _OPENS
    same_role = _STATE_ROLE[:, None] == _STATE_ROLE
    transition_prior = np.where(
        is_start,
        np.where(same_role, 0.1, np.where(_STATE_ROLE < 2, 2.0, 0.2)),
        2.0 * same_role,
    )
    transition_prior[:, viterbi.START] = 0
    speaker_prior = np.full((_FEATURE_CARDINALITIES[0], _NUM_STATES), 0.05)
    speaker_prior[0], speaker_prior[1] = np.where(is_start, 0.5, 10.0), np.where(
        is_start, 4.0, 0.2
    )
    speaker_prior[2 + _STATE_ROLE[is_start], is_start] = 10.0

    emission_counts = emission_counts.reshape(*_FEATURE_CARDINALITIES, _NUM_STATES)
    emissions = np.zeros_like(emission_counts)
    for feature in range(len(_FEATURE_CARDINALITIES)):
        counts = emission_counts.sum(
            tuple(
                axis for axis in range(len(_FEATURE_CARDINALITIES)) if axis != feature
            ),
            keepdims=True,
        )
        emissions += _log_probabilities(
            counts + (speaker_prior.reshape(counts.shape) if feature == 0 else 1),
            feature,
        )
    return TranscriptModel(
        _log_probabilities(transition_counts + transition_prior, 1),
        emissions.reshape(-1, _NUM_STATES),
    )


def fit_transcript_model(turns_df: DataFrame) -> TranscriptModel:
    """Fit the HMM on labelled turns: ``conv_id``, ``position``, ``role``, and the raw ``text`` with its marker.

    A turn follows the one at ``position - 1``, or starts a transcript if there is none. Rows with a null position or
    a role outside ``ROLES`` are ignored. A model fitted on empty input still parses clearly marked transcripts.
    """
    role_index = F.array_position(F.lit(list(ROLES)), F.col("role")).cast("int") - 1

    def encode_state(symbol: Column, idx: Column) -> Column:
        # Symbol 0 is a blank line: no marker and zero length.
        return (
            1
            + role_index * len(_PHASES)
            + F.when(idx == 0, _OPENS).when(symbol == 0, _BLANK).otherwise(_CONTINUES)
        )

    valid_df = turns_df.filter(
        F.col("role").isin(*ROLES) & F.isnotnull("position")
    ).withColumn("symbols", _parse_lines()["symbol"])
    states = F.transform("symbols", encode_state).alias("states")
    labelled_df = materialize(valid_df.select("conv_id", "position", "symbols", states))
    next_position = F.try_add("position", F.lit(1)).alias("position")
    entry_states_df = labelled_df.groupBy("conv_id", next_position).agg(
        F.min(F.element_at("states", -1)).alias("entry")
    )
    joined_df = labelled_df.join(entry_states_df, ["conv_id", "position"], "left")
    lines_df = joined_df.select("*", F.posexplode("states").alias("at", "state"))
    prev_state = F.coalesce(
        F.get("states", F.col("at") - 1), "entry", F.lit(viterbi.START)
    )
    transition_counts = np.zeros((_NUM_STATES, _NUM_STATES))
    emission_counts = np.zeros((np.prod(_FEATURE_CARDINALITIES), _NUM_STATES))
    for from_state, to_state, symbol, count in (
        lines_df.groupBy(prev_state, "state", F.get("symbols", "at")).count().collect()
    ):
        transition_counts[from_state, to_state] += count
        emission_counts[symbol, to_state] += count
    return _estimate_model(transition_counts, emission_counts)


def _assign_segments(chunks_df: DataFrame, fan_in: int) -> DataFrame:
    position = F.coalesce(
        F.col("position").cast("bigint"), F.lit(np.iinfo(np.int64).max)
    )
    return chunks_df.select(
        F.struct("conv_id").alias("sequence"),
        F.call_function("div", position, F.lit(fan_in)).alias("segment"),
        F.struct(position.alias("position"), text_or_empty().alias("text")).alias(
            "piece"
        ),
    )


def _collect_segment_lines(chunks_df: DataFrame) -> DataFrame:
    """Aggregate each segment's chunks into parsed ``lines``, with their symbols in ``items``."""
    text = F.array_join(F.sort_array(F.collect_set("piece"))["text"], "\n")
    parsed_df = (
        chunks_df.groupBy(*viterbi.KEY)
        .agg(text.alias("text"))
        .select(*viterbi.KEY, _parse_lines().alias("lines"))
    )
    return parsed_df.withColumn("items", F.col("lines.symbol"))


def _extract_turn_parts(decoded_df: DataFrame) -> DataFrame:
    """Return one row per turn in each segment. Markers are stripped only from lines that start a turn."""
    lines, path = F.col("lines"), F.col("path")

    def is_turn_start(idx: Column) -> Column:
        return (path[idx]["exit"] - 1) % len(_PHASES) == _OPENS

    def get_line(idx: Column) -> Column:
        return F.when(is_turn_start(idx), lines[idx]["body"]).otherwise(
            F.concat(lines[idx]["marker"], lines[idx]["body"])
        )

    def build_part(start: Column, end: Column) -> Column:
        return F.struct(
            (path[start]["earlier"] - (~is_turn_start(start)).cast("int")).alias(
                "turn"
            ),
            F.lit(list(ROLES))[
                ((path[start]["exit"] - 1) / len(_PHASES)).cast("int")
            ].alias("role"),
            F.array_join(
                F.transform(
                    F.sequence(start, F.coalesce(end, F.size(lines)) - 1), get_line
                ),
                "\n",
            ).alias("text"),
        )

    start_indices = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1),
        lambda idx: (idx == 0) | is_turn_start(idx),
    )
    parts = bind_once(
        start_indices,
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), build_part
        ),
    )
    return decoded_df.select("sequence.conv_id", "segment", F.inline(parts))


def parse_transcripts(
    chunks_df: DataFrame, model: TranscriptModel, fan_in: int = viterbi.FAN_IN
) -> DataFrame:
    """Return one row per turn, with only ``conv_id``, ``turn`` (0-based), ``role`` and ``text`` without the marker.

    A transcript is the ``text`` of its chunks, ordered by ``position`` and joined with newlines. It can be a single
    row or be split at any line boundary; chunk boundaries don't affect decoding. Each task processes ``fan_in``
    positions at a time, so heavily skewed transcript sizes are supported.

    Null text is treated as an empty line, null positions sort last, and ties are broken by text. Rows are
    deduplicated. Chunks with a null ``conv_id`` form one transcript. Blank lines around a turn are trimmed, and an
    all-blank transcript yields one empty turn. Other columns are ignored, and empty input gives empty output.
    """
    ship_package(chunks_df.sparkSession)
    chunks_df = _assign_segments(chunks_df, fan_in)
    long_keys_df = viterbi.find_long_sequence_segments(chunks_df)
    # Single-segment transcripts are decoded in the task that aggregates them. Only longer ones need a second shuffle.
    short_df = viterbi.decode_single_segment(
        _collect_segment_lines(chunks_df.join(long_keys_df, viterbi.KEY, "left_anti")),
        model.steps,
    )
    long_df = viterbi.decode(
        materialize(
            _collect_segment_lines(
                chunks_df.join(long_keys_df, viterbi.KEY, "left_semi")
            )
        ),
        model.steps,
        fan_in,
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("segment", "text")))["text"], "\n"
    )
    merged_df = (
        _extract_turn_parts(long_df)
        .groupBy("conv_id", "turn", "role")
        .agg(text.alias("text"))
    )
    return (
        _extract_turn_parts(short_df)
        .drop("segment")
        .union(merged_df)
        .withColumn("text", F.btrim("text", F.lit("\n")))
    )


def render_turns(turns_df: DataFrame) -> DataFrame:
    """Add a ``rendered`` column with each turn in ChatML. Concatenating them in order gives the conversation.

    Control tokens in ``text`` are escaped with a space, so the text cannot end its turn or inject another.
    Null text is treated as empty, and a null ``role`` defaults to user.
    """
    text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"<(?=\|im_(?:start|end)\|>)", "< "
    )
    role = F.coalesce("role", F.lit(ROLES[0]))
    return turns_df.withColumn(
        "rendered",
        F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(f"{TURN_END}\n")),
    )
