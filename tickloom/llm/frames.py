"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def text_or_empty(col_name: str = "text") -> Column:
    """Make a text column safe to decode in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a join key that identifies a document even if ``doc_id`` is null or shared by different texts."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Make the fields nullable to match a materialized key, so joins need no cast and can reuse the shuffle.
    return key.cast("struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Using a generator prevents downstream filters from recomputing them."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.drop(*field_names).select("*", F.inline(F.array(struct_col)))
