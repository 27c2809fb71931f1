"""Console output: a title, the window, and the first rows of each window's ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewin.functions import utc_text


def show_ranked(ranked: DataFrame, title: str, n: int, columns: list[str]) -> None:
    """Prints, for each window of a small finished ranking, the title with the window
    end and its first ``n`` rows. Rows come to the driver a partition at a time, so that a long
    backlog of windows does not fill it."""
    top = ranked.where(F.col("rank") <= n).select(
        utc_text("window_end", "yyyy-MM-dd HH:mm:ss").alias("_end"), "rank", *columns
    )
    current = None
    for r in top.orderBy("_end", "rank").toLocalIterator():
        if r["_end"] != current:
            current = r["_end"]
            print(f"{title} : {current}")
        print("  " + "  ".join(str(r[c]) for c in columns))
