"""Column expressions built only from Spark's built-in functions."""

from quotewin.functions.scalars import (
    EXCHANGE_TZ,
    allow_repeated_keys,
    checked_sum,
    exchange_day,
    exchange_time,
    gain_loss,
    json_object,
    json_text,
    json_value,
    rsi_score,
    rsi_signal,
    row_text,
    strict_json,
    to_price,
    to_volume,
    trimmed,
    unmarked,
    utc_text,
    wall_time,
)

__all__ = [
    "EXCHANGE_TZ",
    "allow_repeated_keys",
    "checked_sum",
    "exchange_day",
    "exchange_time",
    "gain_loss",
    "json_object",
    "json_text",
    "json_value",
    "rsi_score",
    "rsi_signal",
    "row_text",
    "strict_json",
    "to_price",
    "to_volume",
    "trimmed",
    "unmarked",
    "utc_text",
    "wall_time",
]
