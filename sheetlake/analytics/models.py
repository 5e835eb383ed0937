"""Models that train on dates before a cutoff and predict for dates on or after it.

Results are rounded to mask floating-point differences caused by summation order across tasks.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    log1p,
    min_by,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
)

from sheetlake.functions.numbers import ratio, total
from sheetlake.operators.relational import lookup_join
from sheetlake.operators.scaling import with_scale_factor
from sheetlake.schemas import COUNT_COLUMN_MAP, KEY_COLUMNS
from sheetlake.sources.scratch import materialize

DECIMALS = 6
# Minimum scale factor at which monetary amounts are labelled as inflated.
INFLATION_FACTOR = 10

_COST_FEATURES = ("log_cpm", "above_baseline")
# Grid search candidates for the per-shop effect, in log-odds.
_SHOP_EFFECTS = [step / 4 for step in range(-24, 25)]


class FaultModel(NamedTuple):
    """Log-odds model of inflated amounts: an `intercept`, weights for `_COST_FEATURES` and per-shop effects."""

    intercept: float
    weights: tuple[float, ...]
    shop_effects: DataFrame


def score_scale_faults(
    latest_snapshots: DataFrame, scale_periods: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability that each shop day on or after the cutoff reports inflated amounts.

    Scores depend on the daily metrics and `fit_fault_model`, so scaling rules affect them only through training.
    """
    shop_days = materialize(
        labelled_shop_days(latest_snapshots, scale_periods), "shop-days"
    )
    model = fit_fault_model(shop_days, cutoff)
    holdout = lookup_join(
        _with_baseline(shop_days).filter(col("tanggal") >= cutoff),
        model.shop_effects,
        ["toko"],
    )
    log_odds = _log_odds(model.intercept, model.weights) + ifnull("effect", lit(0.0))
    return holdout.select(
        "toko",
        "tanggal",
        "inflated",
        F.round(1 / (1 + exp(-log_odds)), DECIMALS).alias("score"),
    )


def labelled_shop_days(
    latest_snapshots: DataFrame, scale_periods: DataFrame
) -> DataFrame:
    """Return each shop day's log cost per thousand impressions (`log_cpm`) and rule-based `inflated` label."""
    cost, impressions = (
        F.sum(col(name).cast("double")) for name in ("biaya", "impresi_iklan_produk")
    )
    shop_days = (
        latest_snapshots.groupBy("toko", "tanggal")
        .agg(greatest(cost, lit(0.0)).alias("cost"), impressions.alias("impressions"))
        .filter("toko != '' AND impressions > 0")
        .selectExpr("toko", "tanggal", "log1p(1000 * cost / impressions) AS log_cpm")
    )
    labelled = with_scale_factor(shop_days, scale_periods).filter(
        col("problem").isNull()
    )
    return labelled.select(
        "toko",
        "tanggal",
        "log_cpm",
        (col("scale_factor") >= INFLATION_FACTOR).alias("inflated"),
    )


def fit_fault_model(
    shop_days: DataFrame,
    cutoff: date,
    half_life_days: float = 14.0,
    prior_std: float = 1.0,
) -> FaultModel:
    """Fit a logistic regression with per-shop effects on the `labelled_shop_days` before the cutoff.

    The features are log CPM and its difference from the shop's 10th percentile, a low baseline because inflation
    only increases CPM. Each shop effect is then the MAP estimate under a normal prior with standard deviation
    `prior_std`. Faults persist over time, so that estimate favors recent days, with weights that halve every
    `half_life_days`. If the training data has a single class, the model predicts it with probability 1.
    """
    training = _with_baseline(shop_days.filter(col("tanggal") < cutoff)).withColumn(
        "label", col("inflated").cast("int")
    )
    training = materialize(training, "training-days")
    base_rate = training.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        empty_effects = training.select("toko", lit(0.0).alias("effect")).limit(0)
        return FaultModel(
            math.inf if base_rate else -math.inf,
            (0.0,) * len(_COST_FEATURES),
            empty_effects,
        )

    examples = training.withColumn("features", array_to_vector(array(*_COST_FEATURES)))
    model = LogisticRegression(regParam=0.01).fit(examples)
    intercept, *weights = (
        round(float(value), DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )

    margin = (2 * col("label") - 1) * (_log_odds(intercept, weights) + col("effect"))
    loss = (
        F.sum(_decay_weight(cutoff, half_life_days) * log1p(exp(-margin)))
        + (col("effect") / prior_std) ** 2 / 2
    )
    candidates = training.withColumn("effect", explode(lit(_SHOP_EFFECTS))).groupBy(
        "toko", "effect"
    )
    losses = candidates.agg(F.round(loss, DECIMALS).alias("loss"))
    effects = losses.groupBy("toko").agg(
        min_by("effect", struct("loss", "effect")).alias("effect")
    )
    return FaultModel(intercept, tuple(weights), effects)


def _with_baseline(shop_days: DataFrame) -> DataFrame:
    baseline = percentile("log_cpm", 0.1).over(Window.partitionBy("toko"))
    return shop_days.withColumn("above_baseline", col("log_cpm") - baseline)


def _log_odds(intercept: float, weights: Sequence[float]) -> Column:
    return sum(
        (weight * col(name) for weight, name in zip(weights, _COST_FEATURES)),
        lit(intercept),
    )


def _decay_weight(cutoff: date, half_life_days: float) -> Column:
    return 0.5 ** (datediff(lit(cutoff), "tanggal") / half_life_days)


def predict_expected_orders(
    latest_snapshots: DataFrame, cutoff: date, prior_clicks: float = 300.0
) -> DataFrame:
    """Predict expected orders from clicks for each ad day on or after the cutoff.

    The conversion rate is estimated globally, then per shop, then per shop and product. Each level is smoothed
    toward its parent with a pseudo-count of `prior_clicks`, so sparse or unseen groups fall back to the parent rate.
    Missing clicks are imputed from impressions at the global click-through rate. Training uses all days before
    the cutoff, including misreported ones; see `_robust_binomial_totals`.
    """
    ad_days = latest_snapshots.withColumnsRenamed(COUNT_COLUMN_MAP).select(
        *KEY_COLUMNS, *COUNT_COLUMN_MAP.values()
    )
    ad_days = materialize(ad_days.filter(col("orders_sku").isNotNull()), "ad-days")
    training = ad_days.filter(col("tanggal") < cutoff)

    global_ctr = (
        training.agg(
            try_divide(*_robust_binomial_totals(col("clicks"), col("impressions")))
        ).first()[0]
        or 0.0
    )
    imputed_clicks = greatest(
        coalesce("clicks", col("impressions") * global_ctr), lit(0.0)
    )
    orders, clicks = _robust_binomial_totals(col("orders_sku"), imputed_clicks)
    global_cvr = training.agg(try_divide(orders, clicks)).first()[0] or 0.0

    holdout = ad_days.filter(col("tanggal") >= cutoff).withColumn(
        "rate", lit(global_cvr)
    )
    for group_keys in (["toko"], ["toko", "id_produk"]):
        observed_totals = training.groupBy(*group_keys).agg(
            orders.alias("seen_orders"), clicks.alias("seen_clicks")
        )
        smoothed_rate = (col("seen_orders") + prior_clicks * col("rate")) / (
            col("seen_clicks") + prior_clicks
        )
        holdout = lookup_join(holdout, observed_totals, group_keys).withColumn(
            "rate", coalesce(smoothed_rate, "rate")
        )
        holdout = holdout.drop("seen_orders", "seen_clicks")
    return holdout.select(
        *KEY_COLUMNS,
        "orders_sku",
        F.round(imputed_clicks * col("rate"), DECIMALS).alias("expected_orders"),
    )


def _robust_binomial_totals(
    successes: Column, trials: Column, saturation: float = 10_000.0
) -> tuple[Column, Column]:
    """Return weighted sums of successes and trials that are robust to outliers.

    Each row's success rate is clipped to [0, 1], and its effective number of trials stays below
    `saturation` regardless of the reported count.
    """
    trials = when(successes.isNotNull(), greatest(trials, lit(1.0)))
    weight = trials / (1 + trials / saturation)
    return F.sum(
        weight * least(greatest(successes / trials, lit(0.0)), lit(1.0))
    ), F.sum(weight)


def forecast_orders(
    silver: DataFrame,
    cutoff: date,
    level_half_life_days: float = 3.0,
    seasonal_half_life_days: float = 14.0,
    prior_orders: float = 200.0,
) -> DataFrame:
    """Return each shop's forecast and actual daily orders for the seven days starting at the cutoff.

    The forecast is a level multiplied by a day-of-week seasonal factor. Both are estimated from the shop's full
    history with exponential decay, each using its own half-life. Seasonal factors are smoothed toward the global
    factors with a pseudo-count of `prior_orders`.
    """
    end_date = cutoff + timedelta(days=6)
    daily = silver.filter((col("toko") != "") & (col("tanggal") <= end_date))
    daily = materialize(
        daily.groupBy("toko", "tanggal").agg(total("orders_sku").alias("orders")),
        "daily-orders",
    )
    half_lives = {"level": level_half_life_days, "pattern": seasonal_half_life_days}

    # Build one row per shop and forecast date, holding the aggregated history for that weekday.
    history = daily.filter(col("tanggal") < cutoff)
    clipped_orders = greatest("orders", lit(0))
    weekday_totals = history.groupBy("toko", F.weekday("tanggal").alias("weekday")).agg(
        *(
            F.sum(clipped_orders * _decay_weight(cutoff, days)).alias(
                f"{prefix}_orders"
            )
            for prefix, days in half_lives.items()
        )
    )
    horizon = (
        history.groupBy("toko")
        .agg(F.min("tanggal").alias("opened"))
        .withColumn("tanggal", explode(sequence(lit(cutoff), lit(end_date))))
        .withColumns(
            {
                f"{prefix}_days": _decayed_weekday_weight(cutoff, days)
                for prefix, days in half_lives.items()
            }
        )
        .withColumn("weekday", F.weekday("tanggal"))
        .join(weekday_totals, ["toko", "weekday"], "left")
        .join(daily, ["toko", "tanggal"], "left")
        .fillna(0, ["level_orders", "pattern_orders", "orders"])
    )
    shop_window = Window.partitionBy("toko")
    mean_orders = ratio(
        F.sum("pattern_orders").over(shop_window),
        F.sum("pattern_days").over(shop_window),
    )
    horizon = materialize(
        horizon.withColumn("if_flat", mean_orders * col("pattern_days")), "shop-weeks"
    )

    seasonality = (col("pattern_orders") + prior_orders * _weekday_factors(horizon)) / (
        col("if_flat") + prior_orders
    )
    level = F.sum("level_orders").over(shop_window) / F.sum(
        col("level_days") * seasonality
    ).over(shop_window)
    forecast = F.round(level * seasonality, DECIMALS).alias("forecast_orders")
    return horizon.select(
        "toko", "tanggal", col("orders").alias("actual_orders"), forecast
    )


def _decayed_weekday_weight(cutoff: date, half_life_days: float) -> Column:
    """Sum the decay weights for a forecast date's weekday since the shop `opened`, including days with no rows.

    Uses the closed form of the geometric series, so a mistyped year does not generate a huge date range.
    """
    n_weeks = floor(datediff("tanggal", "opened") / 7)
    weekly_decay = 0.5 ** (7 / half_life_days)
    return (
        _decay_weight(cutoff, half_life_days)
        * weekly_decay
        * (1 - weekly_decay**n_weeks)
        / (1 - weekly_decay)
    )


def _weekday_factors(horizon: DataFrame) -> Column:
    """Return the ratio of orders on each row's weekday to an average day, across all shops. Never zero."""
    factors = dict(
        horizon.groupBy("weekday")
        .agg((F.sum("pattern_orders") + 1) / (F.sum("if_flat") + 1))
        .collect()
    )
    return lit([factors.get(weekday, 1.0) for weekday in range(7)])[col("weekday")]
