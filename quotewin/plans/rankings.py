"""The four analyses as jobs over the landed quote table, and their unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.operators import indicators as ind
from quotewin.operators.bars import dedupe_bars, latest_revision
from quotewin.operators.ranking import rank_symbols, top_symbols
from quotewin.operators.windows import poll_gate
from quotewin.scratch import stored_once
from quotewin.sources.tables import read_table

ANALYSES = ("sma", "mps", "rsi", "hvt")

# The ranked metric of each analysis, as its ranking names it.
METRIC = {"sma": "avg_closing_price", "mps": "profit", "rsi": "rsi", "hvt": "total_volume"}

# Console titles of the four analyses.
TITLE = {
    "sma": "Simple Moving Average Closing Price",
    "rsi": "Relative Strength Index",
    "mps": "Maximum Profitable Stock",
    "hvt": "Buy this Stock having Highest Volume Traded",
}

# Rows shown per window on the console: show()'s default of 20, or the single answer.
CONSOLE_ROWS = {"sma": 20, "rsi": 20, "mps": 1, "hvt": 1}

# Window length and slide of each analysis; None slides by the whole length.
SLIDE = {"sma": "5 minutes", "mps": "5 minutes", "rsi": "1 minute", "hvt": None}

BAR_COLS = ["quote_id", "poll_id", "symbol", "ts", "open", "close", "volume", "arrival_ts"]


def quote_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_bars")


def four_analyses(
    bars: DataFrame,
    time_col: str = "ts",
    order_cols: Sequence[str] = ind.QUOTE_ORDER,
    poll_cols: Sequence[str] = ind.QUOTE_POLL,
    gate_rows: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The four ranked analyses of one bars table. The moving average and the profit
    ranking share one aggregate of close and open means."""
    means = ind.close_open_means(bars, ind.LENGTH, SLIDE["sma"], time_col)
    return {
        "sma": ind.finish_moving_average(means),
        "mps": ind.finish_max_profit(means),
        "rsi": ind.relative_strength(
            bars, ind.LENGTH, SLIDE["rsi"], time_col, order_cols, poll_cols, gate_rows=gate_rows
        ),
        "hvt": ind.highest_volume(bars, ind.LENGTH, SLIDE["hvt"], time_col),
    }


def as_ranking_rows(ranked: DataFrame, analysis: str) -> DataFrame:
    """A ranking in the shared long form: analysis, window, symbol, value, rank."""
    return ranked.select(
        F.lit(analysis).alias("analysis"),
        "window_start",
        "window_end",
        "symbol",
        F.col(METRIC[analysis]).cast("double").alias("value"),
        "rank",
    )


def ranking_rows(
    bars: DataFrame,
    time_col: str = "ts",
    order_cols: Sequence[str] = ind.QUOTE_ORDER,
    poll_cols: Sequence[str] = ind.QUOTE_POLL,
    gate_rows: DataFrame | None = None,
) -> DataFrame:
    """The four analyses of one bars table in the long form. The moving average and the profit
    rank the same means, so these are aggregated and shuffled once for both."""
    means = ind.close_open_means(bars, ind.LENGTH, SLIDE["sma"], time_col)
    ranked = rank_symbols(means.withColumn("profit", F.col("avg_close") - F.col("avg_open")), "avg_close", "sma_rank")
    ranked = rank_symbols(ranked, "profit", "mps_rank")
    both = [
        F.struct(F.lit(a).alias("analysis"), F.col(value).alias("value"), F.col(f"{a}_rank").alias("rank"))
        for a, value in (("sma", "avg_close"), ("mps", "profit"))
    ]
    shared = ranked.select("window_start", "window_end", "symbol", F.inline(F.array(*both)))
    rest = four_analyses(bars, time_col, order_cols, poll_cols, gate_rows)
    return shared.unionByName(as_ranking_rows(rest["rsi"], "rsi")).unionByName(as_ranking_rows(rest["hvt"], "hvt")).select(
        "analysis", "window_start", "window_end", "symbol", "value", "rank"
    )


# ---------------------------------------------------------------- single analyses


def sma_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close per symbol in 10-minute windows sliding by 5 minutes, ranked."""
    return ind.moving_average(quote_bars(spark, tables_dir).select("symbol", "ts", "open", "close"))


def max_profit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close minus mean open per symbol in 10/5-minute windows, ranked."""
    return ind.max_profit(quote_bars(spark, tables_dir).select("symbol", "ts", "open", "close"))


def rsi_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSI per symbol in 10-minute windows sliding by 1 minute, for windows holding at
    least 10 polls, ranked."""
    bars = quote_bars(spark, tables_dir).select("quote_id", "poll_id", "symbol", "ts", "close")
    return ind.relative_strength(bars)


def volume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume per symbol in tumbling 10-minute windows, ranked."""
    return ind.highest_volume(quote_bars(spark, tables_dir).select("symbol", "ts", "volume"))


def profit_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most profitable symbol of every 10/5-minute window."""
    ranked = max_profit_ranking(spark, tables_dir)
    return top_symbols(ranked, 1).drop("rank")


def volume_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol with the highest traded volume in every tumbling 10-minute window."""
    return top_symbols(volume_ranking(spark, tables_dir), 1).drop("rank")


def rsi_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overbought, oversold or neutral for every gated RSI."""
    return ind.rsi_signals(rsi_ranking(spark, tables_dir))


def rsi_gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's previous close, gain and loss inside every 10/1-minute window."""
    bars = quote_bars(spark, tables_dir).select("quote_id", "poll_id", "symbol", "ts", "close")
    ch = ind.window_changes(bars)
    return ch.select(
        "window_start",
        "window_end",
        "symbol",
        F.col("rn").cast("int").alias("rn"),
        "quote_id",
        "ts",
        "close",
        "prev_close",
        "gain",
        "loss",
    )


def rsi_window_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct polls and rows of every 10/1-minute window and whether it passes."""
    return poll_gate(quote_bars(spark, tables_dir).select("ts", "poll_id"))


def approx_polls_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct polls of every 10/1-minute window, with a HyperLogLog++ sketch
    that merges map-side: constant memory per window however many rows it holds."""
    from quotewin.operators.windows import with_windows

    bars = quote_bars(spark, tables_dir).select("ts", "poll_id").distinct()
    win = with_windows(bars, ind.LENGTH, "1 minute")
    return win.groupBy("window_start", "window_end").agg(
        F.approx_count_distinct("poll_id", rsd=0.01).alias("approx_polls")
    )


def window_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric of each tumbling 10-minute window and symbol, from one aggregate."""
    cols = ["quote_id", "poll_id", "symbol", "ts", "open", "close", "volume"]
    return ind.window_scorecard(quote_bars(spark, tables_dir).select(*cols))


def console_rows(rankings: dict[str, DataFrame]) -> DataFrame:
    """The rows the console shows per window: the first 20 of the moving average and
    RSI rankings and the first row of the profit and volume rankings."""
    parts = []
    for a in ("sma", "rsi", "mps", "hvt"):
        top = top_symbols(rankings[a], CONSOLE_ROWS[a])
        parts.append(
            top.select(
                F.lit(a).alias("analysis"),
                F.lit(TITLE[a]).alias("title"),
                "window_start",
                "window_end",
                "rank",
                "symbol",
                F.col(METRIC[a]).cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def console_top_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console rows of all four analyses over the landed table."""
    bars = quote_bars(spark, tables_dir).select(*BAR_COLS)
    return console_rows(four_analyses(bars))


# ---------------------------------------------------------------- unions


def arrival_rankings_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four analyses with windows chosen by arrival time, so a late bar counts in
    the window where it lands."""
    bars = quote_bars(spark, tables_dir).select(*BAR_COLS)
    return ranking_rows(bars, "arrival_ts")


def rankings_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four analyses over each bar once, at its latest revision."""
    kept = latest_revision(quote_bars(spark, tables_dir).select(*BAR_COLS), columns=BAR_COLS)
    return ranking_rows(stored_once(kept, "kept-bars"))


def volume_ranking_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 10-minute volume ranking counting each bar once, at its latest revision."""
    cols = ["quote_id", "poll_id", "symbol", "ts", "volume", "arrival_ts"]
    kept = latest_revision(quote_bars(spark, tables_dir).select(*cols), columns=cols)
    return ind.highest_volume(kept)


def all_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four analyses over the whole landed table, in the long form."""
    bars = quote_bars(spark, tables_dir).select(*BAR_COLS)
    return ranking_rows(bars)


def dedupe_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per symbol and bar minute."""
    return dedupe_bars(quote_bars(spark, tables_dir))
