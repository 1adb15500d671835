"""DuckDB SQL implementations of the run reports."""

from tickloom.operators.runs import METRICS
from tickloom.plans.bars_sql import DEDUPLICATED_BARS_SQL, finite_sql
from tickloom.plans.indicators_sql import FORWARD_LABEL_SQL

_METRICS = ", ".join(
    finite_sql(f"metrics['{name}']") + f" AS {name}" for name in METRICS
)
_RUNS_SQL = f"SELECT run_id, experiment, status, start_time, params['model_type'] AS model, {_METRICS} FROM runs"

LOG_RUNS_SQL = f"""
SELECT run_id, coalesce(kind, 'none') AS kind, coalesce(name, '') AS name, experiment, status, start_time,
       param_value, {finite_sql("metric_value")} AS metric_value
FROM runs LEFT JOIN (
    SELECT run_id, 'param' AS kind, unnest(map_keys(params)) AS name, unnest(map_values(params)) AS param_value
    FROM runs
    UNION ALL BY NAME
    SELECT run_id, 'metric' AS kind, unnest(map_keys(metrics)) AS name, unnest(map_values(metrics)) AS metric_value
    FROM runs
) USING (run_id)
"""

READ_RUNS_SQL = f"""
SELECT run_id, status, start_time, params['model_type'] AS model_type, params['lookback'] AS lookback,
       params['features'] AS features, params['batch_size'] AS batch_size, {_METRICS}
FROM runs
WHERE experiment = 'direction_v3'
"""

HIGH_ACCURACY_RUNS_SQL = f"""
SELECT run_id, model, directional_accuracy, start_time
FROM ({_RUNS_SQL})
WHERE experiment = 'direction_v2' AND directional_accuracy > 0.7::DOUBLE
"""

_LATEST_RUNS_SQL = f"""
SELECT *, count(*) OVER w AS finished_runs
FROM ({_RUNS_SQL})
WHERE status = 'FINISHED'
WINDOW w AS (PARTITION BY experiment, model)
QUALIFY row_number() OVER (w ORDER BY start_time DESC NULLS LAST, run_id) = 1
"""

LATEST_RUN_PER_MODEL_SQL = f"""
SELECT run_id, experiment, model, start_time, directional_accuracy, f1_score, finished_runs FROM ({_LATEST_RUNS_SQL})
"""

RANK_MODELS_SQL = f"""
SELECT experiment, (row_number() OVER w)::INT AS place, run_id, model, directional_accuracy, f1_score, loss, val_loss,
       start_time
FROM ({_LATEST_RUNS_SQL})
WINDOW w AS (PARTITION BY experiment ORDER BY directional_accuracy DESC NULLS LAST, run_id)
"""

MODEL_LEADERBOARD_SQL = f"""
SELECT place, run_id, model, coalesce(printf('%.2f%%', 100 * directional_accuracy), 'N/A') AS accuracy,
       coalesce(printf('%.4f', f1_score), 'N/A') AS f1_score, coalesce(printf('%.4f', loss), 'N/A') AS train_loss,
       coalesce(printf('%.4f', val_loss), 'N/A') AS validation_loss, start_time AS last_run
FROM ({RANK_MODELS_SQL})
WHERE experiment = 'direction_v3'
"""

BEST_RUN_SQL = f"""
SELECT preferred, experiment, run_id, model, status, start_time, directional_accuracy
FROM (
    SELECT preferred, if(preferred IN (SELECT experiment FROM experiments), preferred, 'direction_v2') AS experiment
    FROM (VALUES ('direction_v3'), ('direction_v4'), ('direction_v5')) wishes(preferred)
)
JOIN experiments USING (experiment)
JOIN ({_RUNS_SQL}) USING (experiment)
QUALIFY row_number() OVER (
    PARTITION BY preferred ORDER BY directional_accuracy DESC NULLS LAST, start_time DESC NULLS LAST, run_id
) = 1
"""

BEST_ITERATION_SQL = f"""
WITH epochs AS (
    SELECT run_id, epoch, epoch_count, {finite_sql("logged")} AS loss
    FROM (
        SELECT run_id, unnest(val_losses) AS logged, generate_subscripts(val_losses, 1)::INT AS epoch,
               len(val_losses)::INT AS epoch_count
        FROM runs
    )
), compared AS (
    SELECT *, loss < coalesce(min(loss) OVER earlier, 'infinity'::DOUBLE) AS improves
    FROM epochs
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tracked AS (
    SELECT *, max(if(improves, epoch, NULL)) OVER so_far AS best_epoch, min(loss) OVER so_far AS best_val_loss
    FROM compared
    WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
)
SELECT run_id, epoch_count, epoch AS stop_epoch, epoch - coalesce(best_epoch, 0) = 10 AS stopped_early,
       best_epoch, best_val_loss
FROM tracked
WHERE stopped_early OR epoch = epoch_count
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch) = 1
"""

_LABELLED_PREDICTIONS_SQL = f"""
SELECT run_id, label, if(probability > 0.5, 1, 0) AS prediction,
       least(greatest(probability, 1e-7), 1 - 1e-7) AS limited, -ln(if(label = 1, limited, 1 - limited)) AS loss
FROM (SELECT DISTINCT * FROM predictions) JOIN ({FORWARD_LABEL_SQL}) USING (ticker, ts)
WHERE probability BETWEEN 0 AND 1 AND future_return IS NOT NULL
"""

DIRECTIONAL_ACCURACY_SQL = f"""
SELECT run_id, count(*) AS judged_count, count(*) FILTER (prediction = label) AS correct_count,
       correct_count / judged_count AS directional_accuracy
FROM ({_LABELLED_PREDICTIONS_SQL})
GROUP BY run_id
"""

F1_SCORE_SQL = f"""
SELECT run_id, count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction > label) AS fp,
       count(*) FILTER (prediction < label) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM ({_LABELLED_PREDICTIONS_SQL})
GROUP BY run_id
"""

LOG_LOSS_SQL = f"""
SELECT run_id, sum(calls)::BIGINT AS judged_count, sum(total) / sum(calls) AS log_loss,
       avg(total / calls) AS balanced_log_loss
FROM (SELECT run_id, count(*) AS calls, sum(loss) AS total FROM ({_LABELLED_PREDICTIONS_SQL}) GROUP BY run_id, label)
GROUP BY run_id
"""

MEAN_SQUARED_ERROR_SQL = f"""
WITH actuals AS (SELECT * FROM ({DEDUPLICATED_BARS_SQL}) WHERE close IS NOT NULL)
SELECT run_id, count(*) AS judged_count, avg((forecast_close - close) ** 2) AS mse,
       mse / (SELECT coalesce(nullif(max(close) - min(close), 0), 1) ** 2 FROM actuals) AS scaled_mse
FROM (SELECT DISTINCT * FROM predictions) JOIN actuals USING (ticker, ts)
WHERE isfinite(forecast_close)
GROUP BY run_id
"""

REALIZED_LEADERBOARD_SQL = f"""
SELECT experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY realized_accuracy DESC, model NULLS LAST))::INT AS place,
       * EXCLUDE (experiment)
FROM (
    SELECT experiment, model, count(*) AS run_count, sum(a.judged_count)::BIGINT AS judged_count,
           sum(correct_count) / sum(a.judged_count) AS realized_accuracy, avg(r.directional_accuracy) AS logged_accuracy
    FROM ({DIRECTIONAL_ACCURACY_SQL}) a JOIN ({_RUNS_SQL}) r USING (run_id)
    GROUP BY experiment, model
)
"""
