"""DuckDB SQL implementations of the feature dataset, scaler and sequence queries."""

from collections.abc import Sequence

from tickloom.operators.sequences import CLASSIFIER_FEATURES, FORECAST_FEATURES
from tickloom.plans.bars_sql import CALENDAR_FEATURES_SQL
from tickloom.plans.indicators_sql import (
    BARS_WITH_INDICATORS_SQL,
    TICKER_WINDOW,
    labels_sql,
    returns_sql,
)
from tickloom.plans.news_sql import JOIN_SENTIMENT_SQL
from tickloom.sources.schemas import DATASET_COLUMNS, INDICATOR_COLUMNS

BUILD_FEATURES_SQL = f"""
SELECT {", ".join(DATASET_COLUMNS)}
FROM ({BARS_WITH_INDICATORS_SQL})
JOIN ({CALENDAR_FEATURES_SQL}) USING (ticker, ts)
JOIN ({JOIN_SENTIMENT_SQL}) USING (ticker, ts)
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in INDICATOR_COLUMNS)}
"""

CLASS_BALANCE_SQL = f"""
SELECT direction, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows,
       row_count / total_rows AS share
FROM (SELECT if(close > lag(close) OVER {TICKER_WINDOW}, 1, 0) AS direction FROM ({BUILD_FEATURES_SQL}))
GROUP BY direction
"""

_TICKER_ORDERED_SPLIT = "if(row_number() OVER (ORDER BY ticker_ord, ticker, ts) <= count(*) OVER () * 4 // 5, 'train', 'test')"
_LABELLED_SQL = f"""
SELECT * FROM ({returns_sql(labels_sql(BUILD_FEATURES_SQL))})
WHERE close_ret IS NOT NULL AND volume_ret IS NOT NULL AND volatility IS NOT NULL
"""

TRAINING_ROWS_SQL = f"""
SELECT ticker, ts, {_TICKER_ORDERED_SPLIT} AS split, label, {", ".join(CLASSIFIER_FEATURES)}
FROM ({_LABELLED_SQL}) JOIN symbols USING (ticker)
"""

_TRAINING_ROWS_BY_TIME_SQL = f"""
SELECT *, if(row_number() OVER {TICKER_WINDOW} <= count(*) OVER (PARTITION BY ticker) * 4 // 5, 'train', 'test') AS split
FROM ({_LABELLED_SQL})
WHERE future_return IS NOT NULL
"""


def _values_sql(features: Sequence[str]) -> str:
    return f"[{', '.join(features)}]::DOUBLE[]"


def _scaler_sql(
    relation: str, features: Sequence[str], center_expr: str, scale_expr: str
) -> str:
    return f"""
    SELECT feature, position::INT AS position, {center_expr} AS center, coalesce(nullif({scale_expr}, 0), 1) AS scale
    FROM (
        SELECT unnest({list(features)}) AS feature, unnest(range({len(features)})) AS position,
               unnest({_values_sql(features)}) AS value
        FROM {relation}
    )
    GROUP BY feature, position
    """


def _robust_scaler_sql(relation: str) -> str:
    iqr_expr = "quantile_cont(value, 0.75) - quantile_cont(value, 0.25)"
    return _scaler_sql(
        f"{relation} WHERE split = 'train'",
        CLASSIFIER_FEATURES,
        "quantile_cont(value, 0.5)",
        iqr_expr,
    )


def _minmax_scaler_sql(relation: str) -> str:
    return _scaler_sql(
        relation, FORECAST_FEATURES, "min(value)", "max(value) - min(value)"
    )


def scaled_sql(source_sql: str, features: Sequence[str], scaler_sql: str) -> str:
    """Build SQL adding the scaled features as the list ``step``. ``scaler_sql`` can read the source as ``unscaled``."""
    return f"""
    WITH unscaled AS MATERIALIZED ({source_sql}), scaler AS MATERIALIZED ({scaler_sql})
    SELECT *, list_transform({_values_sql(features)}, lambda value, i: (value - centers[i]) / scales[i]) AS step
    FROM (
        SELECT *, (SELECT list(center ORDER BY position) FROM scaler) AS centers,
               (SELECT list(scale ORDER BY position) FROM scaler) AS scales
        FROM unscaled
    )
    """


def labelled_sequences_sql(source_sql: str, scaler_sql: str) -> str:
    return f"""
    SELECT ticker, ts, split,
           list(step) OVER (PARTITION BY ticker, split ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS x,
           label
    FROM ({scaled_sql(source_sql, CLASSIFIER_FEATURES, scaler_sql)})
    QUALIFY len(x) = 24
    """


def forecast_samples_sql(source_sql: str) -> str:
    """Build SQL for the train and test forecast samples. ``source_sql`` must provide a ``step`` column."""
    return f"""
    SELECT *, {_TICKER_ORDERED_SPLIT} AS split
    FROM (
        SELECT ticker, ts, close, step,
               list(step) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS x
        FROM ({source_sql})
        QUALIFY len(x) = 60
    ) JOIN symbols USING (ticker)
    """


def _step_columns(features: Sequence[str]) -> str:
    return ", ".join(
        f"step[{index}] AS {feature}" for index, feature in enumerate(features, start=1)
    )


FIT_ROBUST_SCALER_SQL = _robust_scaler_sql(f"({TRAINING_ROWS_SQL})")

ROBUST_SCALE_SQL = f"""
SELECT ticker, ts, split, label, {_step_columns(CLASSIFIER_FEATURES)}
FROM ({scaled_sql(TRAINING_ROWS_SQL, CLASSIFIER_FEATURES, _robust_scaler_sql("unscaled"))})
"""

PREPARE_TRAINING_SQL = labelled_sequences_sql(
    TRAINING_ROWS_SQL, _robust_scaler_sql("unscaled")
)
PREPARE_TRAINING_BY_TIME_SQL = labelled_sequences_sql(
    _TRAINING_ROWS_BY_TIME_SQL, _robust_scaler_sql("unscaled")
)

_SAMPLES_SQL = f"""
SELECT * FROM ({TRAINING_ROWS_SQL}) QUALIFY row_number() OVER (PARTITION BY ticker, split ORDER BY ts) > 24
"""

CLASS_WEIGHTS_SQL = f"""
SELECT label, count(*) AS sample_count, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({_SAMPLES_SQL})
WHERE split = 'train'
GROUP BY label
"""

DATASET_SUMMARY_SQL = f"""
SELECT dataset, count(ts) AS row_count, count(DISTINCT ticker) AS ticker_count, min(ts) AS first_ts,
       max(ts) AS last_ts, time_steps, column_count
FROM (VALUES ('features', 1, 36), ('train', 24, 10), ('test', 24, 10)) shapes(dataset, time_steps, column_count)
LEFT JOIN (
    SELECT 'features' AS dataset, ticker, ts FROM ({BUILD_FEATURES_SQL})
    UNION ALL
    SELECT split, ticker, ts FROM ({_SAMPLES_SQL})
) USING (dataset)
GROUP BY dataset, time_steps, column_count
"""

FIT_MINMAX_SCALER_SQL = _minmax_scaler_sql(f"({BUILD_FEATURES_SQL})")

_MINMAX_SCALED_SQL = scaled_sql(
    BUILD_FEATURES_SQL, FORECAST_FEATURES, _minmax_scaler_sql("unscaled")
)
MINMAX_SCALE_SQL = (
    f"SELECT ticker, ts, {_step_columns(FORECAST_FEATURES)} FROM ({_MINMAX_SCALED_SQL})"
)

FORECAST_SEQUENCES_SQL = f"""
SELECT ticker, ts, split, x, step[1] AS target FROM ({forecast_samples_sql(_MINMAX_SCALED_SQL)})
"""
