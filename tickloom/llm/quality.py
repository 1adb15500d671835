"""Quality filtering with weak supervision, using only built-in DataFrame functions.

Rules vote on each document or abstain. Their accuracies are estimated from their agreement over the whole corpus.
Documents are filtered on the posterior probability of being good, so one negative vote need not reject a document.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import WORD, document_key, bind_once, with_struct_fields, words
from tickloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tickloom.operators.joins import unique_column_name
from tickloom.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each output column to the Java regular expression whose matches it counts.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
    "n_letterless_words": r"(?<!\S)[^\p{L}\s]++(?!\S)",
    "n_garbled_words": r"[#*$%&|<>=~^\\{}�]\S*",
    "n_mark_runs": r"[!?#*$%&|<>=~_]{2,}",
}
_SENTENCE_TERMINATORS = """.!?…。！？؟।:"'”’»)"""


def _entries_with_duplicate_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. The entries must sort by ``key`` first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbour(entry: Column, i: Column) -> Column:
            return (key(F.get(sorted_entries, i - 1)) == key(entry)) | (
                key(F.get(sorted_entries, i + 1)) == key(entry)
            )

        return F.filter(sorted_entries, matches_neighbour)

    return bind_once(F.sort_array(entries), keep_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is first packed into a long as a 32-bit hash and its position. Words are compared only if hashes match.
    """

    def pack_trigram(last_token: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(tokens[pos], tokens[pos + 1], last_token), 32) + pos
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.struct(tokens[pos], tokens[pos + 1], tokens[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    candidates = _entries_with_duplicate_key(
        F.transform(F.slice(tokens, 3, F.size(tokens)), pack_trigram),
        lambda x: F.shiftright(x, 32),
    )
    starts = _entries_with_duplicate_key(
        F.transform(candidates, unpack_trigram), lambda x: x["words"]
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2)))
        )
    )


def _ends_mid_sentence(line: Column) -> Column:
    """Return whether a line ends without a sentence terminator."""
    return ~F.contains(
        F.lit(_SENTENCE_TERMINATORS),
        F.right(F.btrim(line, F.lit(" \t\v\f\r")), F.lit(1)),
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules, computed over the whole ``text``. All counts are 0 for a null text.

    ``word_chars`` counts the code points in words. Only lines containing a word are counted, and ``n_dup_lines``
    counts duplicates of an earlier line. ``n_repeat_words`` counts words in repeated trigrams, first occurrence included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_open_lines": F.size(F.filter(lines, _ends_mid_sentence)),
            **{
                name: F.size(F.regexp_extract_all(text, F.lit(pattern), 0))
                for name, pattern in _COUNT_PATTERNS.items()
            },
        }
        return F.struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return with_struct_fields(
        docs,
        bind_once(
            words(text),
            lambda tokens: bind_once(
                nonblank_lines, lambda lines: build_metrics(tokens, lines)
            ),
        ),
    )


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a labelling rule that votes ``BAD`` or ``GOOD``, and abstains if neither condition is true."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def _ratio_rule(
    numerator_col: str, denominator_col: str, good_up_to: float, bad_above: float
) -> Column:
    ratio = F.try_divide(numerator_col, denominator_col)
    return vote(ratio <= good_up_to, ratio > bad_above)


def standard_rules() -> dict[str, Column]:
    """Return the default rules over the ``measure_quality`` columns, for prose in any space-delimited language."""
    mean_word_length = F.try_divide("word_chars", "n_words")
    # Unlike the plain type-token ratio (TTR), root TTR doesn't decrease as a text gets longer.
    root_ttr = F.try_divide("n_distinct_words", F.sqrt("n_words"))
    return {
        "symbols": _ratio_rule("n_symbols", "n_words", 0.02, 0.1),
        "garbled_words": _ratio_rule("n_garbled_words", "n_words", 0.05, 0.15),
        "letterless_words": _ratio_rule("n_letterless_words", "n_words", 0.1, 0.2),
        "non_letters": _ratio_rule("n_non_letters", "word_chars", 0.1, 0.25),
        "mark_runs": _ratio_rule("n_mark_runs", "n_words", 0.02, 0.1),
        "capitals": _ratio_rule("n_capitals", "word_chars", 0.1, 0.4),
        "open_lines": _ratio_rule("n_open_lines", "n_lines", 0.2, 0.8),
        "repeated_lines": _ratio_rule("n_dup_lines", "n_lines", 0.1, 0.4),
        "repeated_phrases": _ratio_rule("n_repeat_words", "n_words", 0.15, 0.4),
        "word_length": vote(
            mean_word_length.between(3.5, 7), ~mean_word_length.between(3, 10)
        ),
        "vocabulary": vote(root_ttr >= 4.5, root_ttr < 3),
    }


def classify_quality(
    metrics_df: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``votes``, ``quality_probability``, ``base_failed`` and ``kept`` to the output of ``measure_quality``.

    A document fails the base check if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or if over
    ``MAX_REPEAT_PERCENT`` of its words are repeated. Otherwise it is kept if its probability is at least ``threshold``.
    Rule accuracies are fitted on all input rows, including duplicates. Empty input gives empty output. As in
    ``measure_quality``, existing columns are preserved unless a new column has the same name.

    Rows are materialized for both fitting and scoring, so drop ``text`` first unless it is needed downstream.
    """
    rules = standard_rules() if rules is None else rules
    votes_df = materialize(metrics_df.withColumn("votes", F.array(*rules.values())))
    probability = fit_label_model(votes_df, len(rules)).probability_column(
        F.col("votes")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality_probability": probability, "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_probability") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the documents (``doc_id``, ``text``) that ``classify_quality`` keeps, with all columns unchanged.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    key_col = unique_column_name(docs, "key")
    metrics_df = measure_quality(
        docs.select(document_key().alias(key_col), "text")
    ).drop("text")
    rejected_df = (
        classify_quality(metrics_df, rules, threshold)
        .filter(~F.col("kept"))
        .select(key_col)
        .distinct()
    )
    return docs.join(rejected_df, document_key() == F.col(key_col), "left_anti")
