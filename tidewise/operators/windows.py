"""History windows, horizon labels, model inputs and the chronological split.

A window starts at daily row i of a gauge: history rows i..i+H-1, horizon rows
i+H..i+H+N-1, all counted in observed rows.  Everything is computed with
window frames anchored on the start row over the gauge's daily rows, so no
self-join and no per-gauge Python loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.columns import date_text
from tidewise.operators.thresholds import exceeded
from tidewise.schemas import PER_DAY_FEATURES, STATIC_FEATURES

HIST_DAYS = 7
FUTURE_DAYS = 14
VAL_FRAC = 0.15
MIN_SPLIT_ROWS = 10


class NoWindowsError(RuntimeError):
    """No gauge has enough daily rows for a history window and its horizon."""


class EmptyValidationError(RuntimeError):
    """The chronological split left no validation example."""


def _w():
    return Window.partitionBy("station_name").orderBy("date")


def order_by_series_time(df: DataFrame, time_col: str = "date") -> DataFrame:
    """Final output order: by gauge, then time (windows never need it; they sort per gauge)."""
    return df.orderBy("station_name", time_col)


def filter_short_series(daily: DataFrame, hist_days: int = HIST_DAYS,
                        future_days: int = FUTURE_DAYS) -> DataFrame:
    """Daily rows of gauges with at least hist_days + future_days rows (a per-gauge count)."""
    n = F.count("*").over(Window.partitionBy("station_name"))
    return daily.withColumn("_n", n).where(F.col("_n") >= hist_days + future_days).drop("_n")


def series_vocabulary(daily: DataFrame) -> DataFrame:
    """Distinct gauge names numbered from 0 in code-point order (binary string order).

    The vocabulary has one row per gauge, so its global numbering is a small sort.
    """
    names = daily.select("station_name").where(F.col("station_name").isNotNull()).distinct()
    return names.select("station_name", (F.row_number().over(
        Window.orderBy("station_name")) - 1).cast("int").alias("idx"))


def one_hot_column(idx: F.Column, size: int | F.Column) -> F.Column:
    """Float indicator array of length ``size`` with 1 at ``idx``; all zeros when idx is NULL.

    Built from repeated zeros around a single one, so no per-slot lambda runs.
    """
    zero, one = F.lit(0.0).cast("float"), F.lit(1.0).cast("float")
    size = F.lit(size)
    hit = F.concat(F.array_repeat(zero, idx), F.array(one), F.array_repeat(zero, size - 1 - idx))
    inside = idx.isNotNull() & (idx >= 0) & (idx < size)
    return F.when(inside, hit).otherwise(F.array_repeat(zero, size))


def gauge_digits(idx: F.Column, size: int) -> F.Column:
    """The gauge's number, counted from 1, as binary digits, the lowest first; all zeros when idx is NULL.

    They tell ``size`` gauges apart as one-hot slots do, in as many values as ``size`` has binary digits.
    """
    number = F.coalesce(idx + 1, F.lit(0))
    return F.array(*[F.shiftright(number, k).bitwiseAND(F.lit(1)).cast("float") for k in range(max(1, size.bit_length()))])


def station_one_hot(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One-hot vectors for the given names; names outside the vocabulary get zeros."""
    size = vocabulary.count()
    return (names.join(vocabulary, "station_name", "left")
            .select("station_name", one_hot_column(F.col("idx"), size).alias("one_hot")))


def day_vector(kind: str = "double") -> F.Column:
    return F.array(*[F.col(c).cast(kind) for c in PER_DAY_FEATURES])


def day_is_finite() -> F.Column:
    """All twenty per-day inputs are present and finite once cast to float."""
    checks = [F.col(c).cast("float") for c in PER_DAY_FEATURES]
    ok = F.lit(True)
    for x in checks:
        ok = ok & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")).cast("float"))
    return F.coalesce(ok, F.lit(False))


def history_blocks(features: DataFrame, hist_days: int = HIST_DAYS) -> DataFrame:
    """Blocks of ``hist_days`` rows ending at each row, flattened oldest first."""
    w = _w()
    block = F.flatten(F.collect_list(day_vector()).over(w.rowsBetween(1 - hist_days, 0)))
    return (features.select("station_name", "date",
                            F.lag("date", hist_days - 1).over(w).alias("hist_start"),
                            block.alias("history"))
            .where(F.col("hist_start").isNotNull())
            .select("station_name", "hist_start", F.col("date").alias("hist_end"), "history"))


def horizon_windows(flagged: DataFrame, hist_days: int = HIST_DAYS,
                    future_days: int = FUTURE_DAYS) -> DataFrame:
    """Windows with a full horizon: start date, horizon start and label (any flag ahead)."""
    w = _w()
    last = hist_days + future_days - 1
    return (flagged.select(
        "station_name", "date",
        F.lead("date", hist_days).over(w).alias("future_date"),
        F.lead("date", last).over(w).alias("_last"),
        F.max("exceeded").over(w.rowsBetween(hist_days, last)).alias("label"))
        .where(F.col("_last").isNotNull())
        .select("station_name", date_text("date").alias("hist_start"),
                date_text("future_date").alias("future_start"), F.col("label").cast("int")))


def example_windows(features: DataFrame, thresholds: DataFrame, vocab_size: int,
                    vocabulary: DataFrame, hist_days: int = HIST_DAYS,
                    future_days: int = FUTURE_DAYS) -> DataFrame:
    """The windows of :func:`window_inputs` with ``features``, the flat model input, in place of its parts."""
    windows = window_inputs(features, thresholds, vocabulary, hist_days, future_days)
    return windows.withColumn("features", flat_features(vocab_size)).drop("inputs", "idx")


def flat_features(size: int | F.Column) -> F.Column:
    """The flat model input of a window: its ``inputs``, then one slot for each of ``size`` gauges."""
    return F.concat("inputs", one_hot_column(F.col("idx"), size))


def window_inputs(features: DataFrame, thresholds: DataFrame, vocabulary: DataFrame,
                  hist_days: int = HIST_DAYS, future_days: int = FUTURE_DAYS) -> DataFrame:
    """All windows with a full horizon, before the finiteness filter.

    ``features`` is the daily feature table; ``thresholds`` has one thr_used per
    station_name.  The daily flag is computed in place from value_max, so only
    per-gauge tables are joined and the windows reuse the features' partitioning
    by gauge.  Columns: station_name, hist_start, future_start, label, inputs
    (float array: history and gauge statistics), idx (the gauge's place in the
    vocabulary), finite (history all finite), hist_flags (the history rows'
    flags, oldest first).
    """
    w = _w()
    last = hist_days + future_days - 1
    days = (features.join(thresholds.select("station_name", "thr_used"), "station_name", "left")
            .withColumn("exceeded", exceeded())
            .join(vocabulary, "station_name", "left"))
    frame = w.rowsBetween(0, hist_days - 1)
    hist = F.flatten(F.collect_list(day_vector("float")).over(frame))
    finite = F.min(day_is_finite().cast("int")).over(frame) == 1
    statics = F.array(*[F.col(c).cast("float") for c in STATIC_FEATURES])
    framed = days.select(
        "station_name", "date",
        F.lead("date", hist_days).over(w).alias("future_date"),
        F.lead("date", last).over(w).alias("_last"),
        F.max("exceeded").over(w.rowsBetween(hist_days, last)).alias("label"),
        F.collect_list(F.coalesce("exceeded", F.lit(0))).over(frame).alias("hist_flags"),
        hist.alias("_hist"), finite.alias("finite"), statics.alias("_static"), "idx",
    ).where(F.col("_last").isNotNull())
    return framed.select("station_name", date_text("date").alias("hist_start"),
                         date_text("future_date").alias("future_start"),
                         F.col("label").cast("int").alias("label"),
                         F.concat("_hist", "_static").alias("inputs"), "idx", "finite", "hist_flags")


def split_examples(examples: DataFrame, val_frac: float = VAL_FRAC,
                   min_rows: int = MIN_SPLIT_ROWS) -> DataFrame:
    """Per gauge by future_start: the first floor((1 - val_frac) * n) train, the rest validate.

    Gauges with fewer than ``min_rows`` examples only train.
    """
    w = Window.partitionBy("station_name").orderBy("future_start")
    n = F.count("*").over(Window.partitionBy("station_name"))
    cut = F.floor(F.lit(1.0 - val_frac) * n)
    is_val = (n >= F.lit(min_rows)) & (F.row_number().over(w) > cut)
    return examples.withColumn("is_val", is_val)
