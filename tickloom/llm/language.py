"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.frames import text_or_empty, with_struct_fields
from tickloom.models.shipping import ship_package

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
NUM_BUCKETS = 1 << _BUCKET_BITS
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256
_SLICE_CHARS = 1 << 16
_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)
# An extra bucket after the n-gram buckets holds each language's document count.
_DOCUMENT_BUCKET = NUM_BUCKETS


def _sparse_counts(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield n-gram counts for each slice of a text batch as (text index, bucket, count), sorted by text index.

    Letters are lowercased, and each run of non-word characters is collapsed to a single space.
    """
    tables = arrays.character_tables()
    in_word = (tables.classes[codes] & (arrays.LETTER | arrays.MARK)) > 0
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    chars = np.where(in_word, tables.lower[codes], _SPACE)[keep_mask]
    text_keys = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint32) << _BUCKET_BITS, np.diff(offsets)
    )[keep_mask]
    for start in range(0, len(chars), _SLICE_CHARS):
        hashes = np.zeros(_SLICE_CHARS, np.uint32)
        keys = []
        for last in range(start, start + MAX_NGRAM_LENGTH):
            next_chars = chars[last : last + _SLICE_CHARS]
            hashes = (hashes[: len(next_chars)] + next_chars) * _MULTIPLIER
            hashes ^= hashes >> 15
            start_keys = text_keys[start : start + len(next_chars)]
            keys.append(
                (start_keys | hashes & (NUM_BUCKETS - 1))[
                    start_keys == text_keys[last : last + _SLICE_CHARS]
                ]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield unique_keys >> _BUCKET_BITS, (unique_keys & (NUM_BUCKETS - 1)).astype(
            np.intp
        ), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior per language and a log likelihood per language and n-gram bucket."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        codes, offsets = arrays.code_points(texts)
        log_joint = np.tile(self.log_prior, (len(texts), 1))
        for text_ids, buckets, counts in _sparse_counts(codes, offsets):
            starts = np.flatnonzero(arrays.changes(text_ids))
            for language_id, weights in enumerate(self.log_likelihood):
                log_joint[text_ids[starts], language_id] += np.add.reduceat(
                    weights[buckets] * counts, starts
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        classes = np.bitwise_or.reduceat(
            arrays.character_tables().classes[codes], offsets[:-1]
        )
        return [
            (self.languages[best], score) if has_letter else (UNDETERMINED, 0.0)
            for best, score, has_letter in zip(
                log_joint.argmax(axis=1), posterior.tolist(), classes & arrays.LETTER
            )
        ]


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_BUCKETS + 1, np.int64)
    )
    for batch in batches:
        for language, doc_count in Counter(batch["lang"].to_pylist()).items():
            totals[language][_DOCUMENT_BUCKET] += doc_count
            for texts in arrays.text_batches(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for _, buckets, ngram_counts in _sparse_counts(
                    *arrays.code_points(texts)
                ):
                    np.add.at(totals[language], buckets, ngram_counts)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def fit_language_model(train_df: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Null text is treated as empty.

    Counts are pre-aggregated per partition and summed by Spark, so the collected size doesn't grow with the corpus.
    With no labeled rows, the model has no languages. More than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    docs = train_df.filter(F.isnotnull("lang")).select(
        "lang", text_or_empty().alias("text")
    )
    languages = sorted(
        row.lang
        for row in docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    ship_package(docs.sparkSession)
    partial_counts = docs.mapInArrow(
        _count_partition, "lang string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), NUM_BUCKETS + 1))
    language_ids = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[language_ids.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    ngrams = counts[:, :NUM_BUCKETS]
    doc_counts = counts[:, _DOCUMENT_BUCKET]
    log_likelihood = np.log(
        (ngrams + smoothing)
        / (ngrams.sum(axis=1, keepdims=True) + smoothing * NUM_BUCKETS)
    )
    # Ignore unseen n-grams, which would otherwise favor the language with the least training text.
    log_likelihood[:, ~ngrams.any(axis=0)] = 0
    return LanguageModel(
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihood.astype(np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Ties resolve to the language that sorts first. Rows, including duplicates, are scored independently with no
    shuffle, and empty input gives empty output. Existing columns are preserved unless they share an output name.
    """
    ship_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            pred
            for batch in arrays.text_batches(texts)
            for pred in model_bc.value.predict(batch)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return with_struct_fields(docs, predict(text_or_empty()))
