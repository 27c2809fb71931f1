"""Scalar column functions: lenient number parsing, wall-time parsing, RSI arithmetic.

Every function returns a Column made of JVM-side expressions, so it stays inside
whole-stage code generation and works the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Quote times inside JSON are exchange wall time without a zone.
EXCHANGE_TZ = "America/New_York"

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# The only accepted time text: yyyy-MM-dd HH:mm:ss.
_WALL_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

# A field whose value is a number, and any number outside quotes with the text before it.
_NUMBER_FIELD = r'"\s*:\s*-?[0-9]'
_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,\]}])"
)

# Leads a number's literal where it stands among texts; a character without a meaning of its own.
_MARK = "\uE000"

# Epoch as a zone-less timestamp, used to render instants as UTC text.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without surrounding white space, a trailing carriage return included."""
    return F.btrim(_col(c), F.lit(" \t\n\x0B\f\r"))


def to_price(c: Column | str) -> Column:
    """Text to double. Decimal text (spaces allowed) parses; anything else, such as
    ``n/a``, ``NaN``, ``1e3`` or empty text, gives NULL. A number from :func:`json_value`
    parses in any form that JSON allows."""
    t = trimmed(c)
    return F.when(t.rlike(_DECIMAL) | t.startswith(_MARK), F.ltrim(t, F.lit(_MARK)).try_cast("double"))


def to_volume(c: Column | str) -> Column:
    """Text to bigint, keeping the integer part of a decimal: ``12.7`` is 12, ``-12.7``
    is -12, ``.5`` is 0. Exponents, empty text and values outside bigint give NULL."""
    t = trimmed(c)
    whole = F.substring_index(t, ".", 1)
    return F.when(t.rlike(_DECIMAL), F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("long")))


def wall_time(c: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as wall time in ``tz``; any other form, or a
    date that does not exist, gives NULL. Independent of the session time zone."""
    t = _col(c)
    # The form has fixed places, which are cheaper to cut out than to split at.
    parts = [F.substring(t, start, n).cast("int") for start, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    made = F.try_make_timestamp(*parts, F.lit(tz))
    return F.when(t.rlike(_WALL_TIME), made)


def utc_text(c: Column | str, fmt: str) -> Column:
    """Formats an instant as UTC wall time, whatever the session time zone."""
    ntz = F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(_EPOCH_NTZ))
    return F.date_format(ntz, fmt)


def exchange_time(c: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """An instant as the exchange's wall time, without a zone and whatever the session's."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def exchange_day(c: Column | str) -> Column:
    """The exchange's date at an instant."""
    return exchange_time(c).cast("date")


def strict_json(c: Column | str) -> Column:
    """The text as a variant whose numbers are strings holding their marked literal, so that
    ``1.50`` and ``4e3`` keep their form. NULL unless the whole text is one JSON value:
    single quotes and text after the value are refused. So is an object that repeats a key,
    unless the session allows it (:func:`allow_repeated_keys`)."""
    t = trimmed(c)
    kept = F.when(t.rlike(_NUMBER_FIELD), F.regexp_replace(t, _NUMBER, f'$1"{_MARK}$2"')).otherwise(t)
    # The parser stops after the first value; the closing mark shows that it read all text.
    whole = F.try_parse_json(F.concat(F.lit("["), kept, F.lit(',"end"]')))
    alone = (F.try_variant_get(whole, "$[1]", "string") == "end") & F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Lets JSON objects repeat a key, as the format does; the last value counts. Spark takes
    this as a setting of the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(c: Column | str) -> Column:
    """The fields of a variant that is an object, else NULL."""
    return F.try_variant_get(_col(c), "$", "map<string,variant>")


def json_value(c: Column | str, *path: str) -> Column:
    """A variant's field, found by its name at each level, with the mark of a number."""
    return F.try_variant_get(_col(c), "$" + "".join(f"['{name}']" for name in path), "string")


def json_text(c: Column | str, *path: str) -> Column:
    """The text of a variant's field; of a number, its literal."""
    return unmarked(json_value(c, *path))


def unmarked(c: Column | str) -> Column:
    """The text of a value; of a number, its literal without the mark."""
    return F.ltrim(_col(c), F.lit(_MARK))


def gain_loss(close: Column | str, prev_close: Column | str) -> tuple[Column, Column]:
    """Splits a close-to-close change into a non-negative gain and loss. A NULL on
    either side gives 0 for both."""
    d = _col(close) - _col(prev_close)
    gain = F.when(d > 0, d).otherwise(F.lit(0.0))
    loss = F.when(d < 0, -d).otherwise(F.lit(0.0))
    return gain, loss


def rsi_score(avg_gain: Column | str, avg_loss: Column | str) -> Column:
    """0 when there is no gain, else 100 when there is no loss, else
    100 - 100 / (1 + gain / loss). The order of the tests is part of the definition."""
    g, lo = _col(avg_gain), _col(avg_loss)
    return (
        F.when(g == 0, F.lit(0.0))
        .when(lo == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))
    )


def rsi_signal(rsi: Column | str) -> Column:
    """Overbought above 70, oversold below 30, neutral otherwise (70 and 30 included)."""
    r = _col(rsi)
    return F.when(r > 70, "overbought").when(r < 30, "oversold").otherwise("neutral")


def checked_sum(c: Column | str) -> Column:
    """Sum of a bigint column that fails on overflow instead of wrapping, whatever the
    session's ANSI setting. NULL when every value is NULL."""
    s = F.try_sum(_col(c))
    overflow = (F.count(_col(c)) > 0) & s.isNull()
    return F.when(overflow, F.raise_error(F.lit("bigint overflow in sum"))).otherwise(s)


def row_text(*cols: Column | str) -> Column:
    """Renders a row as ``[MSFT,107.5]``: fields joined by commas, NULL as ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
