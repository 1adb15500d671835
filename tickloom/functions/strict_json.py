"""Strict JSON parsing that rejects non-standard input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; return null unless it is exactly one JSON value of that type.

    ``from_json`` alone ignores trailing content and accepts a single object as an array.
    To reject both, the text is wrapped in an envelope that ends with its checksum (``seal``). The parser
    only reads that field if the text's brackets and quotes are balanced.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope, f"values array<{data_type}>, seal bigint, faulty string", _OPTIONS
    )
    # The parser tolerates type mismatches, but also some syntax errors. For corrupt records,
    # a second parse that reads only the checksum distinguishes the two cases.
    is_well_formed = F.from_json(envelope, "seal bigint", _OPTIONS)["seal"] == checksum

    def is_valid(result: Column) -> Column:
        is_single_value = (result["seal"] == checksum) & (F.size(result["values"]) == 1)
        return is_single_value & (result["faulty"].isNull() | is_well_formed)

    # Filter a one-element array to reference the result several times without reparsing.
    valid_results = F.filter(F.array(parsed), is_valid)
    return F.get(F.get(valid_results, 0)["values"], 0)


def json_string(variant: Column) -> Column:
    """Extract a JSON string; return null for other types, which a string field would coerce to text."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
