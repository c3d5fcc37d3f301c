"""Planning models: days to finish a job, and daily appointment demand.

Both models are aggregations over the whole history, so training is a Spark
job whose cost grows with the data and whose state is a small table.

* Turnaround: days to complete has a long right tail, and the error measure
  is the mean absolute error, whose best constant is the median.  The model
  is a median per group of one job feature (make, lead mechanic or start
  month), falling back to the overall median for groups with few jobs.  The
  feature (or none) is chosen on a validation split of the training jobs;
  the held-out jobs are never seen before the final evaluation.
* Demand: a weekday profile — the mean count of each weekday over all
  history (days without bookings count as 0).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.functions import equals_ignore_case, whole_days
from wrenchbay.operators.stats import exact_median

log = logging.getLogger("wrenchbay.learn")

Tables = Mapping[str, DataFrame]

FEATURES = ("make", "mechanic", "month")


def job_features(t: Tables) -> DataFrame:
    """One row per job: status flags, days, and the features the model may use."""
    jobs = t["services"].select(
        "service_id",
        equals_ignore_case("service_status", "complete").alias("complete"),
        equals_ignore_case("service_status", "incomeplete").alias("open"),
        whole_days("finish_date", "start_date").alias("days"),
        F.month("start_date").cast("string").alias("month"),
    )
    makes = (
        t["vehicle_receives"]
        .join(t["vehicles"].select("vin", F.lower("make").alias("make")), "vin")
        .groupBy("service_id")
        .agg(F.min("make").alias("make"))
    )
    mechanics = (
        t["mechanic_performs"]
        .filter(F.col("mechanic_id").isNotNull())
        .groupBy("service_id")
        .agg(F.min("mechanic_id").alias("mechanic"))
    )
    return jobs.join(makes, "service_id", "left").join(mechanics, "service_id", "left")


def _fit(train: DataFrame, feature: str | None, min_support: int) -> tuple[DataFrame | None, DataFrame]:
    overall = exact_median(train.withColumn("_all", F.lit(1)), "_all", "days", "m").select("m")
    if feature is None:
        return None, overall
    medians = exact_median(train.filter(F.col(feature).isNotNull()), feature, "days", "m")
    support = train.groupBy(feature).agg(F.count(F.lit(1)).alias("n"))
    groups = medians.join(support, feature).filter(F.col("n") >= min_support).select(feature, "m")
    return groups, overall


def _predict(jobs: DataFrame, feature: str | None, groups: DataFrame | None, overall: DataFrame) -> DataFrame:
    fallback = overall.first()["m"]
    fallback = float(fallback) if fallback is not None else 0.0
    if feature is None:
        return jobs.withColumn("predicted_days", F.lit(fallback))
    out = jobs.join(groups.withColumnRenamed("m", "_m"), feature, "left")
    pred = F.coalesce(F.col("_m").cast("double"), F.lit(fallback))
    return out.withColumn("predicted_days", F.greatest(pred, F.lit(0.0))).drop("_m")


def _mae(pred: DataFrame) -> float | None:
    row = pred.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days"))).alias("mae")).first()
    return row["mae"]


@dataclass
class TurnaroundModel:
    feature: str | None
    predictions: DataFrame
    heldout_mae: float | None
    baseline_mae: float | None
    features: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached job features once the predictions are stored."""
        if self.features is not None:
            self.features.unpersist()


def fit_turnaround(t: Tables, min_support: int = 100, validation_share: int = 5) -> TurnaroundModel:
    """Fit, choose and evaluate the turnaround model; predict every open job."""
    # Features are used by every candidate model: computed once and kept in
    # memory (spilling to disk) until `release`.
    jobs = job_features(t).persist(StorageLevel.MEMORY_AND_DISK)
    finished = jobs.filter(F.col("complete") & F.col("days").isNotNull() & (F.col("days") >= 0))
    heldout = finished.filter(F.col("service_id").endswith("0"))
    train = finished.filter(~F.col("service_id").endswith("0"))

    # Choose the feature on a validation split of the training jobs only.
    in_validation = F.pmod(F.xxhash64("service_id"), F.lit(validation_share)) == 0
    fit_part, check_part = train.filter(~in_validation), train.filter(in_validation)
    scores = {}
    for feature in (None, *FEATURES):
        groups, overall = _fit(fit_part, feature, min_support)
        scores[feature] = _mae(_predict(check_part, feature, groups, overall))
    best = min(scores, key=lambda f: (scores[f] if scores[f] is not None else float("inf"), f is not None))

    groups, overall = _fit(train, best, min_support)
    heldout_mae = _mae(_predict(heldout, best, groups, overall))
    baseline_mae = _mae(_predict(heldout, None, None, overall))
    log.info("turnaround model: feature=%s held-out MAE=%s baseline MAE=%s", best, heldout_mae, baseline_mae)
    open_jobs = jobs.filter(F.col("open"))
    predictions = _predict(open_jobs, best, groups, overall).select("service_id", "predicted_days")
    return TurnaroundModel(best, predictions, heldout_mae, baseline_mae, jobs)


def predict_turnaround_days(t: Tables) -> DataFrame:
    return fit_turnaround(t).predictions


def daily_counts(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Appointments per day for every day in [first, last], zero-filled."""
    spark = t["appointments"].sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    counts = (
        t["appointments"]
        .filter(F.col("appt_date").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("appt_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return days.join(counts, "day", "left").select("day", F.coalesce("n", F.lit(0)).alias("n"))


@dataclass
class Forecast:
    forecast: DataFrame
    mae: float | None
    seasonal_naive_mae: float | None


def forecast_appointments(
    t: Tables,
    history_start: dt.date = dt.date(2020, 1, 1),
    history_end: dt.date = dt.date(2023, 12, 3),
    horizon: int = 28,
) -> Forecast:
    """Weekday-profile forecast for the `horizon` days after `history_end`,
    with its error and the seasonal-naive error where actual counts exist."""
    history = daily_counts(t, history_start, history_end)
    profile = history.groupBy(F.dayofweek("day").alias("dow")).agg(F.avg("n").alias("forecast"))
    last_week = history.filter(F.col("day") > F.lit(history_end - dt.timedelta(days=7))).select(
        F.dayofweek("day").alias("dow"), F.col("n").cast("double").alias("naive")
    )
    future_end = history_end + dt.timedelta(days=horizon)
    future = daily_counts(t, history_end + dt.timedelta(days=1), future_end)
    scored = future.withColumn("dow", F.dayofweek("day")).join(profile, "dow", "left").join(last_week, "dow", "left")
    scored = scored.withColumn("forecast", F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)))
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast") - F.col("n"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("n"))).alias("naive_mae"),
    ).first()
    log.info("appointment forecast: MAE=%s seasonal naive MAE=%s", errors["mae"], errors["naive_mae"])
    return Forecast(scored.select("day", "forecast").orderBy("day"), errors["mae"], errors["naive_mae"])


def forecast_daily_appointments(t: Tables) -> DataFrame:
    return forecast_appointments(t).forecast
