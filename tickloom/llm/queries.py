"""Report queries that run each corpus operator on its full table and return one row per document or page.

Large results, such as spans and retained bytes, are summarized as counts and SHA-256 digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    language,
    main_text,
    mixing,
    pii,
    quality,
    repeats,
    simhash,
    url_rules,
)
from tickloom.llm.pii_patterns import PATTERN_KINDS
from tickloom.llm.tables import read_corpus_table
from tickloom.operators.joins import lookup_join
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
)


def is_held_out(identifier: Column) -> Column:
    """Return whether an id is in the deterministic 25% holdout set excluded from training. False for null."""
    return (F.crc32(identifier.cast("string").cast("binary")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all labelled documents outside the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(F.col("doc_id"))
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    rules_df = create_local_dataframe(spark, URL_RULES, url_rules.RULE_SCHEMA)
    verdicts_df = url_rules.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its quality probability, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified_df = quality.classify_quality(quality.measure_quality(docs).drop("text"))
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the minimum id in its near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the mix samples from each document, including repeats, and their output shards."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = F.col("size")
    # Row ids are stable once materialized. They only join the mix back to the input rows and don't affect sampling.
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_sizes_df = materialize(
        docs.select(row_no, "doc_id", "source", mixing.word_count().alias("size"))
    )
    sources_df = materialize(
        mixing.with_targets(
            mixing.with_cycling_weights(mixing.source_sizes(doc_sizes_df, size))
        )
    )
    mix_df = mixing.mix_sources(doc_sizes_df, sources_df, size)
    sampled_df = mix_df.groupBy("row_no").agg(
        F.sum(size).alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )

    join_key = F.struct("source").alias("origin")
    joined_df = doc_sizes_df.join(sampled_df, "row_no", "left").select("*", join_key)
    report_df = lookup_join(
        joined_df,
        sources_df.select(join_key, "source_size", "target"),
        "origin",
        F.col("row_no"),
    )
    shards = F.concat_ws(",", F.col("shards").cast("array<string>")).alias("shards")
    return report_df.fillna(0, "taken").select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's bytes are removed as duplicates of earlier documents, and a digest of the rest."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
