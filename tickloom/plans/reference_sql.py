"""DuckDB SQL stating what some queries return, over views named after the tables."""

from tickloom.functions import formatting
from tickloom.operators import accounts, cleaning, features, ledgers, market, quality, series, sync

QUERIES = {
    "settle_predictions": accounts.SETTLE_PREDICTIONS_SQL,
    "momentum_forecast": series.MOMENTUM_FORECAST_SQL,
    "volatility_confidence": series.VOLATILITY_CONFIDENCE_SQL,
    "eligible_series": series.ELIGIBLE_SERIES_SQL,
    "momentum_backtest": series.MOMENTUM_BACKTEST_SQL,
    "chronological_split": series.CHRONOLOGICAL_SPLIT_SQL,
    "series_inventory": quality.SERIES_INVENTORY_SQL,
    "sync_cursor": sync.SYNC_CURSOR_SQL,
    "trend_signal": ledgers.TREND_SIGNAL_SQL,
    "user_stats": ledgers.USER_STATS_SQL,
    "recent_trades": ledgers.RECENT_TRADES_SQL,
    "attach_fx": market.ATTACH_FX_SQL,
    "convert_currency": market.CONVERT_CURRENCY_SQL,
    "parse_tickers": market.TICKER_QUOTES_SQL,
    "price_orders": market.PRICE_ORDERS_SQL,
    "price_board": market.PRICE_BOARD_SQL,
    "point_in_time_features": features.POINT_IN_TIME_FEATURES_SQL,
    "coerce_numeric": cleaning.COERCE_NUMERIC_SQL,
    "dedup_bars": cleaning.DEDUP_BARS_SQL,
    "clean_bar_files": cleaning.CLEAN_BAR_FILES_SQL,
    "merge_panel": cleaning.MERGE_PANEL_SQL,
    "inventory_summary": quality.INVENTORY_SUMMARY_SQL,
    "gap_report": quality.SERIES_GAPS_SQL,
    "daily_notional": ledgers.DAILY_NOTIONAL_SQL,
    "recent_predictions": ledgers.RECENT_PREDICTIONS_SQL,
    "normalize_users": ledgers.NORMALIZE_USERS_SQL,
    "minmax_scale": series.MINMAX_SCALE_SQL,
    "rolling_confidence": series.ROLLING_CONFIDENCE_SQL,
    "forecast_metrics": series.FORECAST_METRICS_SQL,
    "latest_context": series.LATEST_CONTEXT_SQL,
    "chart_series": series.CHART_SERIES_SQL,
    "feature_source": series.FEATURE_SOURCE_SQL,
    "validate_orders": market.VALIDATE_ORDERS_SQL,
    "profile_datasets": quality.PROFILE_DATASETS_SQL,
    "check_expectations": quality.CHECK_EXPECTATIONS_SQL,
    "archive_merge": cleaning.ARCHIVE_MERGE_SQL,
    "sort_panel": cleaning.SORT_PANEL_SQL,
    "parse_bar_pages": sync.PARSE_BAR_PAGES_SQL,
    "new_bars": sync.NEW_BARS_SQL,
    "backfill_history": sync.BACKFILL_HISTORY_SQL,
    "series_name": cleaning.SERIES_NAME_SQL,
    "resolve_instruments": cleaning.RESOLVE_INSTRUMENTS_SQL,
    "price_floor": cleaning.PRICE_FLOOR_SQL,
    "parse_dates": cleaning.PARSE_DATES_SQL,
    "conform_bars": cleaning.CONFORM_BARS_SQL,
    "with_times": series.WITH_TIMES_SQL,
    "materialize_features": series.MATERIALIZE_FEATURES_SQL,
    "retention_check": quality.RETENTION_CHECK_SQL,
    "fill_price": market.FILL_PRICE_SQL,
    "nonzero_balances": market.NONZERO_BALANCES_SQL,
    "parse_klines": sync.PARSE_KLINES_SQL,
    "sync_serving_bars": sync.SYNC_SERVING_BARS_SQL,
    "select_series": series.SELECT_SERIES_SQL,
    "promote_live": cleaning.PROMOTE_LIVE_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "forecast_summary": ledgers.FORECAST_SUMMARY_SQL,
    "parse_horizon": formatting.PARSE_HORIZON_SQL,
    "upsert_profiles": ledgers.UPSERT_PROFILES_SQL,
    "inject_live_price": market.INJECT_LIVE_PRICE_SQL,
    "make_windows": series.MAKE_WINDOWS_SQL,
    "stream_sync": sync.STREAM_SYNC_SQL,
    "enforce_limits": market.ENFORCE_LIMITS_SQL,
    "stream_enforce_limits": market.STREAM_ENFORCE_LIMITS_SQL,
}
