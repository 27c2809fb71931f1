"""Declared schemas of the inputs and outputs; nothing is inferred at run time."""

from pyspark.sql import types as T

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]

# The numbered field names of one bar in a vendor reply's time series.
VENDOR_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]

# A poll file read as whole text: path, modification time and content.
POLL_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_ts", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

# Typed bars parsed from poll files, keyed by line identity and position.
POLL_BARS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Landed quotes as stored by the table collectors.
QUOTE_BARS = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

QUOTE_BAR_COLUMNS = [f.name for f in QUOTE_BARS.fields]
POLL_BAR_COLUMNS = [f.name for f in POLL_BARS.fields]
