"""DuckDB SQL implementations of request validation and linear model scoring."""

from tickloom.operators.requests import NUMBER_FIELDS, WHOLE_FIELDS
from tickloom.operators.sequences import CLASSIFIER_FEATURES, FORECAST_FEATURES
from tickloom.plans.features_sql import (
    BUILD_FEATURES_SQL,
    TRAINING_ROWS_SQL,
    forecast_samples_sql,
    labelled_sequences_sql,
    scaled_sql,
)
from tickloom.plans.indicators_sql import returns_sql


def _parse_number_sql(field: str) -> str:
    type_sql = f"json_type(record, '$.{field}')"
    text_sql = f"(record ->> '$.{field}')"
    return rf"""
    CASE WHEN {type_sql} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {type_sql} = 'VARCHAR' AND {text_sql} SIMILAR TO '-?\d+(\.\d+)?'
         THEN try_cast({text_sql} AS DOUBLE) END AS {field}
    """


_RECORD_CHECKS_SQL = " AND ".join(
    [
        "json_type(record, '$.timestamp') = 'VARCHAR'",
        *(f"isfinite({field})" for field in NUMBER_FIELDS),
        *(f"{field} = try_cast({field} AS INT)" for field in WHOLE_FIELDS),
    ]
)

_RECORD_ARRAYS_SQL = """
SELECT request_id, json_extract(body, '$[*]') AS records
FROM (SELECT DISTINCT request_id, if(json_valid(body), body, NULL) AS body FROM requests)
WHERE json_type(body) = 'ARRAY'
"""

_RECORDS_SQL = f"""
SELECT *, bool_and(coalesce({_RECORD_CHECKS_SQL}, false)) OVER (PARTITION BY request_id) AS is_valid
FROM (
    SELECT *, {", ".join(map(_parse_number_sql, (*NUMBER_FIELDS, *WHOLE_FIELDS)))}
    FROM (
        SELECT request_id, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS pos
        FROM ({_RECORD_ARRAYS_SQL})
    )
)
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, pos, record ->> '$.timestamp' AS timestamp_text, {", ".join(NUMBER_FIELDS)},
       hour::INT AS hour, day_of_week::INT AS day_of_week
FROM ({_RECORDS_SQL})
WHERE is_valid
"""

_REQUEST_FEATURES_SQL = f"""
SELECT *, close_ret + volume_ret + volatility IS NOT NULL AS is_usable
FROM ({returns_sql(VALIDATE_REQUESTS_SQL, "(PARTITION BY request_id ORDER BY pos)")})
"""

HISTORY_CHECK_SQL = f"""
SELECT request_id, record_count, usable_count,
       CASE WHEN record_count IS NULL THEN 'invalid' WHEN record_count < 24 THEN 'too_short'
            WHEN usable_count < 24 THEN 'too_short_after_warmup' ELSE 'success' END AS status
FROM (SELECT DISTINCT request_id FROM requests)
LEFT JOIN (
    SELECT request_id, count(*)::INT AS record_count, count_if(is_usable)::INT AS usable_count
    FROM ({_REQUEST_FEATURES_SQL})
    GROUP BY request_id
    UNION ALL
    SELECT request_id, 0, 0 FROM ({_RECORD_ARRAYS_SQL}) WHERE len(records) = 0
) USING (request_id)
"""


def _saved_scaler_sql(model: str) -> str:
    return f"""
    SELECT generate_subscripts(centers, 1) AS position, unnest(centers) AS center, unnest(scales) AS scale
    FROM saved_models WHERE model = '{model}'
    """


PREPARE_REQUESTS_SQL = f"""
SELECT request_id, list(step ORDER BY pos)[-24:] AS x
FROM ({scaled_sql(_REQUEST_FEATURES_SQL, CLASSIFIER_FEATURES, _saved_scaler_sql("SimpleRNN"))})
WHERE is_usable
GROUP BY request_id
HAVING count(*) >= 24
"""


def _linear_model_sql(model: str) -> str:
    return f"""(
    SELECT {{centers: centers, scales: scales, kernel: flatten(layers[1].kernel), bias: layers[1].bias[1]}}
    FROM saved_models WHERE model = '{model}'
    )"""


SCORE_SEQUENCES_SQL = f"""
SELECT ticker, ts, split, label, 1 / (1 + exp(-list_dot_product(flatten(x), m.kernel) - m.bias)) AS probability,
       if(probability > 0.5, 1, 0) AS prediction
FROM (
    SELECT *, {_linear_model_sql("Linear")} AS m
    FROM ({labelled_sequences_sql(TRAINING_ROWS_SQL, _saved_scaler_sql("Linear"))})
)
"""


def _forecast_sql(model: str) -> str:
    scaled_x_sql = f"flatten([list_transform(row, lambda value, i: (value - {model}.centers[i]) / {model}.scales[i]) FOR row IN x])"
    return f"(list_dot_product({scaled_x_sql}, {model}.kernel) + {model}.bias) * {model}.scales[1] + {model}.centers[1] AS {model}_close"


_FORECAST_STEPS_SQL = (
    f"SELECT *, [{', '.join(FORECAST_FEATURES)}] AS step FROM ({BUILD_FEATURES_SQL})"
)

FORECAST_COMPARISON_SQL = f"""
SELECT ticker, ts, close AS actual_close, {_forecast_sql("fast")}, {_forecast_sql("slow")}, {_forecast_sql("trend")}
FROM (
    SELECT *, {_linear_model_sql("Fast")} AS fast, {_linear_model_sql("Slow")} AS slow,
           {_linear_model_sql("Trend")} AS trend
    FROM ({forecast_samples_sql(_FORECAST_STEPS_SQL)})
    WHERE split = 'test'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) <= 100
)
"""
