"""Ingest provider data: CSV bar exports and news search responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.workspace import Workspace
from tickloom.operators.bar_files import (
    HOURLY,
    bad_lines,
    filter_valid_bars,
    parse_bar_lines,
    find_invalid_files,
)
from tickloom.operators.bars import deduplicate_bars, nullify_non_finite
from tickloom.operators.news import newest_versions, read_news, to_article_versions
from tickloom.sources.keyed_table import (
    KeyedTable,
    partition_by_hash,
    partition_by_period,
)
from tickloom.sources.schemas import (
    BAR_KEY,
    BAR_PARTITION_DAYS,
    BAR_VALUE_COLUMNS,
    TABLES,
)
from tickloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_ARTICLE_SCHEMA = (
    "ticker string, url string, title string, published_text string, first_seen timestamp, last_seen timestamp, "
    "response_id bigint, pos int"
)
_ARTICLE_BUCKETS = 32


def normalize_bars(bar_files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write parsed bars to ``file_bars`` and quarantine invalid input in ``bad_lines`` and ``bad_files``."""
    parsed_lines = materialize(parse_bar_lines(bar_files))
    workspace.publish("bad_lines", bad_lines(parsed_lines))
    if invalid_count := workspace.publish(
        "bad_files", find_invalid_files(bar_files)
    ).count():
        log.warning(
            "%d files have no usable header; they are listed in %s",
            invalid_count,
            workspace.path("bad_files"),
        )
    return workspace.publish("file_bars", filter_valid_bars(parsed_lines))


def current_bars(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Return the current hourly bars table. ``file_id`` and ``line_no`` are null for bars not loaded from a file."""
    schema = f"{TABLES['bars']}, file_id bigint, line_no int"
    return KeyedTable(
        spark,
        workspace.path("current_bars"),
        schema,
        ("ts", "ticker"),
        partition_by_period(BAR_PARTITION_DAYS),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    # Nulls sort first, so a version loaded from a file wins ties on fetched_at.
    latest = F.max(
        F.struct("fetched_at", "file_id", "line_no", *BAR_VALUE_COLUMNS)
    ).alias("winner")
    return versions.groupBy(*BAR_KEY).agg(latest).select(*BAR_KEY, "winner.*")


def upsert_fetched_bars(fetched_bars: DataFrame, table: KeyedTable) -> None:
    """Upsert rows from ``bars`` into ``current_bars``, keeping the latest fetch regardless of merge order."""
    lineage_cols = {
        "file_id": F.lit(None).cast("bigint"),
        "line_no": F.lit(None).cast("int"),
    }
    bars = nullify_non_finite(deduplicate_bars(fetched_bars)).withColumns(lineage_cols)
    if table.is_empty():
        table.upsert(bars)
    else:
        table.merge(bars, _get_latest_versions)


def upsert_file_bars(file_bars: DataFrame, table: KeyedTable) -> None:
    """Upsert hourly bars parsed from files into ``current_bars``, writing only the affected bars."""
    table.merge(file_bars.filter(F.col("bar_interval") == HOURLY), _get_latest_versions)


def get_articles_table(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Return the articles table, keyed by ticker and URL."""
    return KeyedTable(
        spark,
        workspace.path("articles"),
        _ARTICLE_SCHEMA,
        ("ticker", "url"),
        partition_by_hash(_ARTICLE_BUCKETS),
    )


def upsert_news_articles(responses: DataFrame, table: KeyedTable) -> None:
    """Upsert articles from the responses into the table returned by ``get_articles_table``."""
    table.merge(to_article_versions(read_news(responses)), newest_versions)
