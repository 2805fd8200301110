"""Data-quality and label reports over readings, daily rows and examples.

Each report is a short chain of aggregations that reduce level by level
(time step, then day, then gauge), so partial aggregation keeps even a very
busy gauge cheap before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.columns import nan_to_null
from tidewise.operators.windows import FUTURE_DAYS, HIST_DAYS
from tidewise.session import cut_lineage


def _keyed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("station_name").isNotNull())


def data_coverage_report(readings: DataFrame) -> DataFrame:
    """Per gauge: time span, rows, present and missing values, days, valued days, repeats."""
    present = nan_to_null("sea_level").isNotNull()
    keyed = _keyed(readings).withColumn("date", F.to_date("obs_time"))
    per_time = (keyed.groupBy("station_name", "date", "obs_time")
                .agg(F.count("*").alias("rows"), F.count_if(present).alias("present")))
    per_day = (per_time.groupBy("station_name", "date")
               .agg(F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"),
                    F.sum("rows").alias("rows"), F.sum("present").alias("present"),
                    F.count("*").alias("times")))
    return per_day.groupBy("station_name").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("present").cast("long").alias("present_values"),
        (F.sum("rows") - F.sum("present")).cast("long").alias("missing_values"),
        F.count("*").cast("long").alias("days"),
        F.count_if(F.col("present") > 0).cast("long").alias("value_days"),
        (F.sum("rows") - F.sum("times")).cast("long").alias("repeated_times"))


def station_gap_report(readings: DataFrame) -> DataFrame:
    """Runs of calendar days with no reading between a gauge's first and last day."""
    days = _keyed(readings).select("station_name", F.to_date("obs_time").alias("date")).distinct()
    nxt = F.lead("date").over(Window.partitionBy("station_name").orderBy("date"))
    return (days.select("station_name", "date", nxt.alias("next"))
            .where(F.datediff("next", "date") > 1)
            .select("station_name", F.date_add("date", 1).alias("gap_start"),
                    F.date_sub("next", 1).alias("gap_end"),
                    (F.datediff("next", "date") - 1).cast("int").alias("days")))


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Gauge times reported more than once: exact re-sends versus corrections.

    The range of each column tells how many different rows a time has if they are all alike, or two.
    Only times with more rows, not all alike, are looked up again to count the different ones.
    """
    keys, lvl, rows = ["station_name", "obs_time"], nan_to_null("sea_level"), F.count("*")
    alike = reduce(lambda a, b: a & b, [F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), rows)
                                        for c in ("latitude", "longitude", "sea_level")])
    repeated = cut_lineage(_keyed(readings).groupBy(*keys).agg(
        rows.alias("rows"), F.min(lvl).alias("min_level"), F.max(lvl).alias("max_level"), alike.alias("alike"))
        .where("rows > 1"), "repeated")
    levels = F.when(F.col("min_level").isNull(), 0).when(F.col("min_level") == F.col("max_level"), 1).otherwise(2)
    plain = repeated.where("alike OR rows = 2").select(
        *keys, "rows", levels.cast("long").alias("distinct_levels"), "min_level", "max_level",
        F.when(F.col("alike"), F.col("rows") - 1).otherwise(0).cast("long").alias("exact_repeats"))
    several = repeated.where("NOT alike AND rows > 2").select(F.col("station_name").alias("_name"), F.col("obs_time").alias("_time"))
    looked_up = _keyed(readings).join(several, (F.col("station_name") == F.col("_name")) & F.col("obs_time").eqNullSafe(F.col("_time")), "left_semi")
    distinct_rows = looked_up.groupBy(*keys, "latitude", "longitude", "sea_level").agg(F.count("*").alias("copies"))
    return plain.unionByName(distinct_rows.groupBy(*keys).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count_distinct(lvl).cast("long").alias("distinct_levels"),
        F.min(lvl).alias("min_level"), F.max(lvl).alias("max_level"),
        (F.sum("copies") - F.count("*")).cast("long").alias("exact_repeats")))


def station_relocations(readings: DataFrame) -> DataFrame:
    """Each gauge's distinct positions with the period and rows of each."""
    return (_keyed(readings).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy("station_name", "latitude", "longitude")
            .agg(F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"),
                 F.count("*").alias("rows")))


def exceedance_episodes(flagged: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days that are all flagged (gaps and islands)."""
    hot = flagged.where(F.col("exceeded") == 1)
    rn = F.row_number().over(Window.partitionBy("station_name").orderBy("date"))
    runs = hot.select("station_name", "date", "value_max",
                      F.date_sub("date", rn).alias("_run"))
    return (runs.groupBy("station_name", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"), F.max("value_max").alias("peak_level"),
        F.min_by("date", F.struct(-F.col("value_max"), F.col("date"))).alias("peak_date"))
        .drop("_run"))


def monthly_exceedance_rates(flagged: DataFrame) -> DataFrame:
    return (flagged.groupBy("station_name", F.year("date").cast("int").alias("year"),
                            F.month("date").cast("int").alias("month"))
            .agg(F.count("*").alias("days"), F.count_if(F.col("exceeded") == 1).alias("flagged_days"))
            .withColumn("rate", F.col("flagged_days") / F.col("days")))


def threshold_source_report(resolved: DataFrame, flagged: DataFrame) -> DataFrame:
    """Threshold source per gauge with flagged-day counts under it and under the fallback."""
    per = (flagged.join(resolved.select("station_name", "fallback"), "station_name", "left")
           .groupBy("station_name").agg(
               F.count("*").alias("days"),
               F.count_if(F.col("exceeded") == 1).alias("flagged_days"),
               F.count_if(F.col("value_max") > F.col("fallback")).alias("_fb"),
               F.max(F.col("fallback").isNotNull()).alias("_has_fb")))
    return (resolved.join(per, "station_name", "left")
            .select("station_name", "source", "thr_used", "days", "flagged_days",
                    (F.col("flagged_days") / F.col("days")).alias("flagged_share"),
                    F.when(F.col("_has_fb"), F.col("_fb")).alias("fallback_flagged_days")))


def short_series_report(daily: DataFrame, hist_days: int = HIST_DAYS,
                        future_days: int = FUTURE_DAYS) -> DataFrame:
    need = hist_days + future_days
    per = daily.groupBy("station_name").agg(F.count("*").alias("n_days"))
    kept = F.col("n_days") >= F.lit(need)
    return per.select("station_name", "n_days", kept.alias("kept"),
                      F.when(kept, F.col("n_days") - F.lit(need - 1)).otherwise(F.lit(0))
                      .cast("long").alias("windows"))


def finite_window_filter(windows: DataFrame) -> DataFrame:
    return (windows.groupBy("station_name").agg(
        F.count("*").alias("windows_formed"),
        F.count_if(~F.col("finite")).alias("windows_dropped"),
        F.count_if(F.col("finite")).alias("windows_kept")))


def example_counts_by_station(examples: DataFrame) -> DataFrame:
    return (examples.groupBy("station_name").agg(
        F.count("*").alias("examples"), F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.min("hist_start").alias("first_hist_start"), F.max("hist_start").alias("last_hist_start"))
        .select("station_name", "examples", "positives", "negatives",
                (F.col("positives") / F.col("examples")).alias("pos_rate"),
                "first_hist_start", "last_hist_start"))


def split_summary(split: DataFrame) -> DataFrame:
    return split.groupBy("station_name").agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_val")).alias("n_train"),
        F.count_if(F.col("is_val")).alias("n_val"),
        F.max(F.when(~F.col("is_val"), F.col("future_start"))).alias("last_train_future_start"),
        F.min(F.when(F.col("is_val"), F.col("future_start"))).alias("first_val_future_start"))


def label_prevalence_by_month(examples: DataFrame) -> DataFrame:
    return (examples.groupBy(F.month(F.to_date("future_start")).cast("int").alias("month"))
            .agg(F.count("*").alias("examples"), F.count_if(F.col("label") == 1).alias("positives"))
            .withColumn("pos_rate", F.col("positives") / F.col("examples")))


def class_balance(examples: DataFrame) -> DataFrame:
    agg = examples.agg(F.count_if(F.col("label") == 1).alias("pos"),
                       F.count_if(F.col("label") == 0).alias("neg"))
    n = F.col("pos") + F.col("neg")
    return agg.select("pos", "neg", n.alias("n"),
                      (F.col("pos") / F.greatest(F.lit(1), n)).cast("double").alias("pos_rate"))


def class_weights(split: DataFrame) -> DataFrame:
    """max(1, neg) / max(1, pos) on the training part and on all examples."""
    tr = ~F.col("is_val")
    agg = split.agg(F.count_if(tr & (F.col("label") == 1)).alias("pt"),
                    F.count_if(tr & (F.col("label") == 0)).alias("nt"),
                    F.count_if(F.col("label") == 1).alias("pa"),
                    F.count_if(F.col("label") == 0).alias("na"))

    def w(neg, pos):
        return (F.greatest(F.lit(1), F.col(neg)) / F.greatest(F.lit(1), F.col(pos))).cast("double")

    return agg.select(w("nt", "pt").alias("pos_weight_train"), w("na", "pa").alias("pos_weight_full"))




def hourly_completeness(readings: DataFrame) -> DataFrame:
    """Per gauge and day: rows, distinct clock hours with rows and with a present value."""
    present = nan_to_null("sea_level").isNotNull()
    per_hour = (_keyed(readings)
                .groupBy("station_name", F.to_date("obs_time").alias("date"),
                         F.hour("obs_time").alias("hour"))
                .agg(F.count("*").alias("rows"), F.max(present).alias("valued")))
    return per_hour.groupBy("station_name", "date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("*").cast("int").alias("hours_with_rows"),
        F.count_if(F.col("valued")).cast("int").alias("hours_with_value")) \
        .withColumn("complete", F.col("hours_with_value") == 24)


def source_overlap(archive_daily: DataFrame, feed_daily: DataFrame, edge_days: int = 7) -> DataFrame:
    """Per gauge in both sources: valued days of each, shared days, the last archive day and the
    first feed day, and the step between the archive's last and the feed's first ``edge_days``
    valued daily means (a datum check before pooling the sources)."""
    def side(df, name, order):
        valued = df.where(F.col("value").isNotNull()).select("station_name", "date", "value")
        rn = F.row_number().over(Window.partitionBy("station_name").orderBy(order))
        return valued.withColumn("_rn", rn).groupBy("station_name").agg(
            F.count("*").alias(f"{name}_days"),
            F.min("date").alias(f"{name}_first"), F.max("date").alias(f"{name}_last"),
            F.avg(F.when(F.col("_rn") <= edge_days, F.col("value"))).alias(f"{name}_edge_mean"))

    shared = (archive_daily.where(F.col("value").isNotNull()).select("station_name", "date")
              .join(feed_daily.where(F.col("value").isNotNull()).select("station_name", "date"),
                    ["station_name", "date"]).groupBy("station_name").agg(F.count("*").alias("shared")))
    a = side(archive_daily, "archive", F.desc("date"))
    f = side(feed_daily, "feed", F.asc("date"))
    return (a.join(f, "station_name").join(shared, "station_name", "left")
            .select("station_name", "archive_days", "feed_days",
                    F.coalesce("shared", F.lit(0)).cast("long").alias("shared_days"),
                    F.col("archive_last").alias("archive_last_day"),
                    F.col("feed_first").alias("feed_first_day"),
                    F.col("archive_edge_mean").alias("archive_tail_mean"),
                    F.col("feed_edge_mean").alias("feed_head_mean"),
                    (F.col("feed_edge_mean") - F.col("archive_edge_mean")).alias("boundary_jump")))
