"""Allow or block URLs using host-suffix and path-prefix rules, matched by hash prefix.

Each URL is expanded into every "host suffix + path prefix" expression that could match a rule. This turns suffix and
prefix checks into an equi-join, whose cost doesn't depend on the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join, salted_join, unique_column_name

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _with_digest(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = expressions.withColumn("digest", F.unhex(F.sha2("expression", 256)))
    return hashed.withColumn("hash_prefix", F.substring("digest", 1, prefix_bytes))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        (F.col("host") != "")
        & ~F.col("host").contains("/")
        & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(_ascii_lower(F.col("host")).alias("host"), path.alias("path"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )


def _build_lookup_expressions(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each location into host suffix and path prefix combinations, limited to lengths that occur in ``rules``."""
    depths, lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    host = F.col("location.host")
    path = F.col("location.path")
    labels = F.split(host, r"\.")
    candidate_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth <= F.size(labels)
    )
    candidate_lengths = F.filter(
        F.lit(lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )
    suffix = F.array_join(F.slice(labels, -F.col("depth"), F.col("depth")), ".")
    return (
        locations.withColumn("depth", F.explode(candidate_depths))
        .withColumn("length", F.explode(candidate_lengths))
        .select(
            "location",
            "depth",
            F.concat(suffix, F.left(path, F.col("length"))).alias("expression"),
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to each page (``page_id``, ``url``).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains if the URL path starts with the rule's path. The
    longest match wins; ties go to a block rule, then to the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A null rule path matches every path; rules without a host or a verdict are ignored.

    Every input row is returned exactly once, including duplicates and null ids, and empty input gives empty output.
    Other columns are preserved unless they share a name with one of the four new columns.

    The join key is the first ``prefix_bytes`` bytes of a SHA-256 digest. Matches are verified against the full
    digest, so ``prefix_bytes`` doesn't affect the result.
    """
    rules = _normalize_rules(rules)
    hashed_rules = _with_digest(
        rules.withColumn("expression", F.concat("host", "path")), prefix_bytes
    )
    rule_lookup = hashed_rules.select(
        "hash_prefix", F.col("digest").alias("rule_digest"), "blocks"
    )

    locations = pages.select(
        _parse_host_and_path(F.col("url")).alias("location")
    ).distinct()
    candidates = _with_digest(_build_lookup_expressions(locations, rules), prefix_bytes)
    matches = lookup_join(
        candidates, rule_lookup, "hash_prefix", F.col("location")
    ).filter("digest = rule_digest")

    location_col = unique_column_name(pages, "location")
    match_col = unique_column_name(pages, "winner")
    precedence = F.struct(F.length("expression"), "blocks", "depth", "expression")
    best_matches = matches.groupBy(F.col("location").alias(location_col)).agg(
        F.max(precedence).alias(match_col)
    )
    parsed_pages = pages.withColumn(location_col, _parse_host_and_path(F.col("url")))
    joined = salted_join(
        parsed_pages, best_matches, location_col, F.col("page_id"), "left"
    )
    is_blocked = F.col(match_col)["blocks"]
    return joined.withColumns(
        {
            "host": F.col(location_col)["host"],
            "path": F.col(location_col)["path"],
            "rule": F.col(match_col)["expression"],
            "verdict": F.when(is_blocked, BLOCK)
            .when(~is_blocked, ALLOW)
            .otherwise(default),
        }
    ).drop(location_col, match_col)
