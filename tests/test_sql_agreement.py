"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.helpers import assert_same_rows, run_sql
from tickloom.plans import (
    bars,
    bars_sql,
    features,
    features_sql,
    indicators,
    indicators_sql,
    news,
    news_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
)

BATCH_QUERY_SQL = {
    features.build_features: features_sql.BUILD_FEATURES_SQL,
    features.class_balance: features_sql.CLASS_BALANCE_SQL,
    features.dataset_summary: features_sql.DATASET_SUMMARY_SQL,
    features.training_rows: features_sql.TRAINING_ROWS_SQL,
    features.fit_robust_scaler: features_sql.FIT_ROBUST_SCALER_SQL,
    features.robust_scale: features_sql.ROBUST_SCALE_SQL,
    features.prepare_training: features_sql.PREPARE_TRAINING_SQL,
    features.prepare_training_by_time: features_sql.PREPARE_TRAINING_BY_TIME_SQL,
    features.class_weights: features_sql.CLASS_WEIGHTS_SQL,
    features.fit_minmax_scaler: features_sql.FIT_MINMAX_SCALER_SQL,
    features.minmax_scale: features_sql.MINMAX_SCALE_SQL,
    features.forecast_sequences: features_sql.FORECAST_SEQUENCES_SQL,
    scoring.validate_requests: scoring_sql.VALIDATE_REQUESTS_SQL,
    scoring.history_check: scoring_sql.HISTORY_CHECK_SQL,
    scoring.prepare_requests: scoring_sql.PREPARE_REQUESTS_SQL,
    scoring.score_sequences: scoring_sql.SCORE_SEQUENCES_SQL,
    scoring.forecast_comparison: scoring_sql.FORECAST_COMPARISON_SQL,
    bars.read_bars: bars_sql.READ_BARS_SQL,
    bars.normalize_bars: bars_sql.NORMALIZE_BARS_SQL,
    bars.rejected_bar_lines: bars_sql.REJECTED_BAR_LINES_SQL,
    bars.union_series: bars_sql.UNION_SERIES_SQL,
    bars.upsert_bars: bars_sql.UPSERT_BARS_SQL,
    bars.ohlcv_bars: bars_sql.OHLCV_BARS_SQL,
    bars.daily_bars: bars_sql.DAILY_BARS_SQL,
    bars.calendar_features: bars_sql.CALENDAR_FEATURES_SQL,
    bars.tail_rows: bars_sql.TAIL_ROWS_SQL,
    bars.ordered_split: bars_sql.ORDERED_SPLIT_SQL,
    indicators.price_changes: indicators_sql.PRICE_CHANGES_SQL,
    indicators.lagged_returns: indicators_sql.LAGGED_RETURNS_SQL,
    indicators.sma: indicators_sql.SMA_SQL,
    indicators.ema: indicators_sql.EMA_SQL,
    indicators.macd: indicators_sql.MACD_SQL,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS_SQL,
    indicators.rsi: indicators_sql.RSI_SQL,
    indicators.rate_of_change: indicators_sql.RATE_OF_CHANGE_SQL,
    indicators.stochastic_k: indicators_sql.STOCHASTIC_K_SQL,
    indicators.atr: indicators_sql.ATR_SQL,
    indicators.obv: indicators_sql.OBV_SQL,
    indicators.log_returns_volatility: indicators_sql.LOG_RETURNS_VOLATILITY_SQL,
    indicators.forward_label: indicators_sql.FORWARD_LABEL_SQL,
    indicators.with_indicators: indicators_sql.WITH_INDICATORS_SQL,
    indicators.trade_bar_indicators: indicators_sql.TRADE_BAR_INDICATORS_SQL,
    indicators.trade_macd_obv: indicators_sql.TRADE_MACD_OBV_SQL,
    news.read_news: news_sql.READ_NEWS_SQL,
    news.valid_articles: news_sql.VALID_ARTICLES_SQL,
    news.merge_news_articles: news_sql.MERGE_NEWS_ARTICLES_SQL,
    news.classify_headlines: news_sql.CLASSIFY_HEADLINES_SQL,
    news.daily_sentiment: news_sql.DAILY_SENTIMENT_SQL,
    news.join_sentiment: news_sql.JOIN_SENTIMENT_SQL,
    news.join_prior_day_sentiment: news_sql.JOIN_PRIOR_DAY_SENTIMENT_SQL,
    news.search_headlines: news_sql.SEARCH_HEADLINES_SQL,
    news.match_news: news_sql.MATCH_NEWS_SQL,
    news.archive_sentiment: news_sql.ARCHIVE_SENTIMENT_SQL,
    runs.log_runs: runs_sql.LOG_RUNS_SQL,
    runs.read_runs: runs_sql.READ_RUNS_SQL,
    runs.high_accuracy_runs: runs_sql.HIGH_ACCURACY_RUNS_SQL,
    runs.latest_run_per_model: runs_sql.LATEST_RUN_PER_MODEL_SQL,
    runs.rank_models: runs_sql.RANK_MODELS_SQL,
    runs.model_leaderboard: runs_sql.MODEL_LEADERBOARD_SQL,
    runs.best_run: runs_sql.BEST_RUN_SQL,
    runs.best_iteration: runs_sql.BEST_ITERATION_SQL,
    runs.directional_accuracy: runs_sql.DIRECTIONAL_ACCURACY_SQL,
    runs.f1_score: runs_sql.F1_SCORE_SQL,
    runs.log_loss: runs_sql.LOG_LOSS_SQL,
    runs.mean_squared_error: runs_sql.MEAN_SQUARED_ERROR_SQL,
    runs.realized_leaderboard: runs_sql.REALIZED_LEADERBOARD_SQL,
}
STREAMING_QUERY_SQL = {
    streams.refresh_features: features_sql.BUILD_FEATURES_SQL,
    streams.stream_ohlcv_bars: bars_sql.OHLCV_BARS_SQL,
    streams.stream_daily_sentiment: news_sql.DAILY_SENTIMENT_SQL,
    streams.stream_accuracy: runs_sql.DIRECTIONAL_ACCURACY_SQL,
}


@pytest.mark.parametrize("query", BATCH_QUERY_SQL)
def test_batch_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(BATCH_QUERY_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", STREAMING_QUERY_SQL)
def test_backfilled_stream_matches_batch_reference_sql(spark, small_data_dir, query):
    expected = run_sql(STREAMING_QUERY_SQL[query], small_data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, small_data_dir), expected)
