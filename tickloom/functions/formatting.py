"""Number formatting for reports."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"


def format_metric(value: Column, spec: str) -> Column:
    """Format the value with a Python format spec such as ``.4f`` or ``.2%``. Nulls become ``N/A``.

    JVM formatters round a double's shortest decimal representation, so they show 0.00015 (stored as
    0.000149999...) as 0.0002. Python rounds the exact binary value. Intended for report rows only.
    """

    @F.arrow_udf("string")
    def format_batch(numbers: pa.Array) -> pa.Array:
        return pa.array(
            [MISSING if n is None else format(n, spec) for n in numbers.to_pylist()],
            pa.string(),
        )

    return format_batch(value)
