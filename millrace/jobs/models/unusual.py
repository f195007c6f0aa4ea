"""Transaction anomaly scoring against per-user baselines."""

from math import sqrt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    rint,
    struct,
    when,
)

from millrace.functions.clock import micros_between
from millrace.jobs.ledger.history import with_parsed_time
from millrace.operators.folds import Lag
from millrace.operators.joins import enrich
from millrace.operators.sliced_window import SlicedWindow
from millrace.plans.lineage import materialise
from millrace.sources.tables import load

_HOURS_PER_DAY_PART = 3
_DAY_PARTS = 24 // _HOURS_PER_DAY_PART
# Weight of the population prior, in transactions per user. It prevents overfitting to a short history.
_POPULATION_WEIGHT = 5
# In log units. Without a floor, a one-cent change would be an outlier for a user who always pays the same price.
_MIN_VARIANCE = 0.05
_CLIP_DEVIATIONS = 3
_SCORE_SCALE = 10_000


def score_transactions(
    user_transactions: DataFrame, flag_from: float = 10.0
) -> DataFrame:
    """Compute three anomaly scores per transaction, their sum as ``score``, and the top component as ``main_reason``.

    - ``amount_score``: how far its log-scaled amount deviates from the user's other transactions.
    - ``time_score``: how rarely the user pays in that part of the day.
    - ``pace_score``: how much sooner than usual it follows the user's previous transaction.

    Each is a negative log-likelihood relative to the typical case: 0 is typical, and 4.5 is three standard deviations.
    User baselines are leave-one-out and computed from clipped values, so a data entry error is masked by neither its
    own value nor its reversal. Components that cannot be computed score 0, and rows with a null ``user_id`` are
    compared with the population. ``is_unusual`` flags scores of at least ``flag_from``.
    """
    features = materialise(_extract_features(user_transactions))
    population_stats = features.agg(*_sufficient_statistics()).first()
    clipped = features.withColumns(
        {name: _clip_outliers(name, population_stats) for name in ("size", "pause")}
    )
    with_user_stats = enrich(
        features, clipped.groupBy("user_id").agg(*_sufficient_statistics()), "user_id"
    )

    raw_scores = {
        "amount": _leave_one_out_z_score("size", population_stats) ** 2 / 2,
        "time": _day_part_surprisal(population_stats),
        "pace": least(_leave_one_out_z_score("pause", population_stats), lit(0.0)) ** 2
        / 2,
    }
    score_cols = {
        f"{name}_score": _round_score(coalesce(value, lit(0.0)))
        for name, value in raw_scores.items()
    }
    scored = with_user_stats.withColumns(score_cols).withColumn(
        "score", _round_score(sum(map(col, score_cols)))
    )
    reasons = [
        struct(col(f"{name}_score").alias("score"), lit(name).alias("name"))
        for name in raw_scores
    ]
    return scored.select(
        "txn_id",
        "user_id",
        "ts",
        "amount",
        *score_cols,
        "score",
        when(col("score") > 0, greatest(*reasons)["name"]).alias("main_reason"),
        (col("score") >= flag_from).alias("is_unusual"),
    )


def _round_score(score: Column) -> Column:
    """Round to four decimals, as further digits depend on summation order. ``rint`` avoids a string conversion."""
    return rint(score * _SCORE_SCALE) / _SCORE_SCALE


def _extract_features(user_transactions: DataFrame) -> DataFrame:
    ledger = with_parsed_time(user_transactions).select(
        "txn_id", "user_id", "ts", "amount"
    )
    lagged = SlicedWindow(ledger, ["user_id"], ["ts", "txn_id"]).accumulate(
        ledger, {"previous_ts": Lag("ts")}
    )
    return lagged.select(
        *ledger.columns,
        log1p(F.abs(col("amount").cast("double"))).alias("size"),
        when(
            isnotnull("user_id"), log1p(micros_between("previous_ts", "ts") / 1e6)
        ).alias("pause"),
        (hour("ts") / _HOURS_PER_DAY_PART).cast("int").alias("day_part"),
    )


def _sufficient_statistics() -> list[Column]:
    """Return the aggregates needed for leave-one-out estimates: counts, sums and sums of squares."""

    def moments(name: str) -> Column:
        value = col(name)
        return struct(
            F.count(value).alias("n"),
            F.sum(value).alias("sum"),
            F.sum(value * value).alias("squares"),
        )

    day_part_counts = array(
        *[count_if(col("day_part") == part) for part in range(_DAY_PARTS)]
    )
    return [
        moments("size").alias("size_moments"),
        moments("pause").alias("pause_moments"),
        day_part_counts.alias("day_parts"),
        F.count("day_part").alias("timed"),
    ]


def _clip_outliers(name: str, population_stats: Row) -> Column:
    """Clip the column to within `_CLIP_DEVIATIONS` standard deviations of the population mean."""
    value, (count, total, sum_squares) = col(name), population_stats[f"{name}_moments"]
    if not count:
        return value
    mean = total / count
    margin = _CLIP_DEVIATIONS * sqrt(
        max(sum_squares / count - mean * mean, _MIN_VARIANCE)
    )
    return (
        when(value < mean - margin, mean - margin)
        .when(value > mean + margin, mean + margin)
        .otherwise(value)
    )


def _leave_one_out_z_score(name: str, population_stats: Row) -> Column:
    """Return the row's z-score against the user's other rows, smoothed with the population prior."""
    value = col(name)
    user_moments = col(f"{name}_moments")
    population_moments = population_stats[f"{name}_moments"]
    if not population_moments["n"]:
        return lit(0.0)

    def smoothed_moment(moment: str, row_contribution: Column) -> Column:
        leave_one_out = coalesce(user_moments[moment] - row_contribution, lit(0))
        return (
            leave_one_out
            + _POPULATION_WEIGHT * population_moments[moment] / population_moments["n"]
        )

    clipped = _clip_outliers(name, population_stats)
    weight = smoothed_moment("n", lit(1))
    mean = smoothed_moment("sum", clipped) / weight
    variance = smoothed_moment("squares", clipped * clipped) / weight - mean * mean
    return (value - mean) / F.sqrt(greatest(variance, lit(_MIN_VARIANCE)))


def _day_part_surprisal(population_stats: Row) -> Column:
    priors = lit(
        [
            (count + 1) / (population_stats["timed"] + _DAY_PARTS)
            for count in population_stats["day_parts"]
        ]
    )
    part = col("day_part")
    smoothed_count = coalesce(
        get("day_parts", part) - 1, lit(0)
    ) + _POPULATION_WEIGHT * get(priors, part)
    probability = smoothed_count / (
        coalesce(col("timed") - 1, lit(0)) + _POPULATION_WEIGHT
    )
    return greatest(-log(probability * _DAY_PARTS), lit(0.0))


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, time of day and velocity are for its user."""
    return score_transactions(load(spark, data_dir, "user_transactions"))
