"""Session anomaly scoring to detect scraping and abuse of zero-priced items.

Each signal contributes its surprisal: the negative log of the fraction of sessions with a value at
least as high. A session's score is the sum (Li et al., 2022). The method is non-parametric and
unsupervised, and reports the signal that contributes most.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import (
    CART,
    PURCHASE,
    SESSION_KEY,
    VIEW,
    in_session,
    is_event_type,
)
from shoptrail.functions.prices import is_valid_price, is_free
from shoptrail.functions.times import elapsed_seconds
from shoptrail.session import materialize

SIGNALS = (
    "events_per_minute",
    "views_per_action",
    "actions_per_view",
    "free_actions",
    "top_price",
)

# Histograms use logarithmic bins, so even the largest double needs fewer than 6,000 bins.
_BINS_PER_LOG_UNIT = 8


def _compute_session_signals(events: DataFrame) -> DataFrame:
    """Compute each session's event rate, mix and prices. Actions are cart events or purchases."""
    views = F.count_if(is_event_type(VIEW))
    actions = F.count_if(is_event_type(CART, PURCHASE))
    minutes = (
        elapsed_seconds(F.min("event_time"), F.max("event_time")).cast("double") / 60
    )
    return (
        deduplicate_events(events.filter(in_session()))
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("event_count"),
            (F.count("*") / (minutes + 1)).alias("events_per_minute"),
            (views / (actions + 1)).alias("views_per_action"),
            (actions / (views + 1)).alias("actions_per_view"),
            F.count_if(is_event_type(CART, PURCHASE) & is_free()).alias("free_actions"),
            F.max(F.when(is_valid_price(), F.col("price")).otherwise(0.0)).alias(
                "top_price"
            ),
        )
    )


def _bin(signal: str) -> Column:
    return (F.log1p(signal) * _BINS_PER_LOG_UNIT).cast("int")


def _surprisal(signal: str, histogram: dict[int, int]) -> Column:
    total = tail_count = sum(histogram.values())
    surprisals = []
    for bin_index in range(max(histogram, default=-1) + 1):
        surprisals.append(f"{math.log(total / tail_count)!r}D")
        tail_count -= histogram.get(bin_index, 0)
    return F.get(F.expr(f"array({', '.join(surprisals)})"), _bin(signal)).cast("double")


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session with its signals, non-negative anomaly ``score`` and ``top_signal``."""
    sessions = materialize(_compute_session_signals(events))
    binned = sessions.select(*[_bin(signal).alias(signal) for signal in SIGNALS])
    counts = (
        binned.unpivot([], list(SIGNALS), "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    histograms = {signal: {} for signal in SIGNALS}
    for signal, bin_index, count in counts.collect():
        histograms[signal][bin_index] = count

    surprisals = {signal: _surprisal(signal, histograms[signal]) for signal in SIGNALS}
    contributions = [
        F.struct(surprisal.alias("surprise"), F.lit(signal).alias("signal"))
        for signal, surprisal in surprisals.items()
    ]
    return sessions.withColumns(
        {
            "score": sum(surprisals.values()),
            "top_signal": F.greatest(*contributions)["signal"],
        }
    )
