"""Models of search clicks as a function of search frequency and rank."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, lit, percentile_approx

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs, is_finite_positive
from stallbook.runtime import run_concurrently
from stallbook.schemas import SEARCH_HISTORY, Table
from stallbook.sinks.store import Store
from stallbook.sources.tables import read_table

TEST_DAYS = 7

# Smoothing pseudo-count that shrinks each SKU's appeal towards 1, limiting noise from small samples.
PRIOR_CLICKS = 20

CLICK_CURVE = Table(
    "click_curve", "intercept double, per_log_demand double, per_log_rank double"
)
CLICK_APPEAL = Table("click_appeal", "sku bigint, appeal double", key=("sku",))
CLICK_ERRORS = Table(
    "click_model_errors", "test_rows bigint, model_error double, baseline_error double"
)

_FEATURES = ("1", "ln(frequency)", "ln(rank)")


def observations(history: DataFrame) -> DataFrame:
    """Filter to rows with a finite positive rank, positive frequency and non-negative clicks."""
    return history.filter(is_finite_positive("rank")).filter(
        "frequency > 0 AND clicks >= 0"
    )


def fit_click_elasticity(history: DataFrame, min_observations: int = 10) -> DataFrame:
    """Fit a least-squares regression of log click rate on log rank for each SKU."""
    regression_args = "ln((clicks + 1D) / (frequency + 1D)), ln(rank)"
    regressions = (
        observations(history)
        .groupBy("sku")
        .agg(
            *exprs(
                "count(*) AS observations",
                "min(rank) < max(rank) AS ranks_vary",
                f"regr_slope({regression_args}) AS slope",
                f"regr_intercept({regression_args}) AS intercept",
            )
        )
    )
    coefficient_exprs = (
        f"if(abs({name}) <= 1e-9, 0, {name}) AS {name}"
        for name in ("slope", "intercept")
    )
    valid_fits = regressions.filter(
        f"ranks_vary AND observations >= {min_observations}"
    )
    return valid_fits.selectExpr("sku", "observations", *coefficient_exprs)


@entry_point
def rank_click_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of each SKU's click rate with respect to its search rank."""
    return fit_click_elasticity(read_table(spark, data_dir, SEARCH_HISTORY))


def _curve_sql(coefficients: tuple[float, ...]) -> str:
    """Build SQL for the curve's predicted clicks, capped at e**43 (near the bigint maximum) to stay finite."""
    return f"exp(least({' + '.join(f'{coef!r}D * {feature}' for coef, feature in zip(coefficients, _FEATURES))}, 43))"


@dataclass(frozen=True)
class ClickModel:
    """Power-law model of clicks on search frequency and rank, scaled by a per-SKU ``appeal`` multiplier."""

    curve: tuple[float, ...]
    appeal: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> ClickModel:
        """Fit log clicks by weighted least squares, building the normal equations in a single aggregation.

        Rows are weighted by clicks because the logarithm of a larger count has lower variance.
        """
        columns = (*_FEATURES, "ln(clicks + 0.5D)")
        moment_exprs = (
            f"coalesce(sum((clicks + 0.5D) * {x} * {y}), 0)"
            for x in _FEATURES
            for y in columns
        )
        moments = np.reshape(
            train_df.selectExpr(*moment_exprs).first(), (len(_FEATURES), len(columns))
        )
        coefficients = tuple(
            np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-10)[0].tolist()
        )
        appeal_sql = f"(sum(clicks) + {PRIOR_CLICKS}) / (sum({_curve_sql(coefficients)}) + {PRIOR_CLICKS}) AS appeal"
        # The rollup's grand total (null SKU) is the fallback appeal for SKUs not seen in training.
        return cls(coefficients, train_df.rollup("sku").agg(expr(appeal_sql)))

    def save(self, store: Store) -> None:
        coefficient_exprs = (
            f"{coef!r}D AS {name}"
            for coef, name in zip(self.curve, CLICK_CURVE.columns)
        )
        run_concurrently(
            store.spark,
            lambda: store[CLICK_CURVE].replace(
                store.spark.sql(f"SELECT {', '.join(coefficient_exprs)}")
            ),
            lambda: store[CLICK_APPEAL].replace(self.appeal),
        )

    @classmethod
    def load(cls, store: Store) -> ClickModel:
        return cls(tuple(store[CLICK_CURVE].read().first()), store[CLICK_APPEAL].read())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``expected_clicks``, which is 0 if the training set was empty."""
        global_appeal = self.appeal.filter("sku IS NULL").select("appeal").scalar()
        prediction = expr(_curve_sql(self.curve)) * coalesce(
            "appeal", global_appeal, lit(0)
        )
        return df.join(self.appeal, "sku", "left").select(
            *df.columns, prediction.alias("expected_clicks")
        )


@entry_point
def search_click_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all but the latest week and score that week.

    Saves the model, scores with the reloaded copy, and writes the mean absolute error of both the model
    and a median baseline. Far fewer clicks than expected indicates an underperforming listing.
    """
    store = Store(spark, output_dir)
    history = read_table(spark, data_dir, SEARCH_HISTORY)
    (train_cutoff,) = history.agg(date_sub(F.max("day"), TEST_DAYS)).first()
    is_training = col("day") <= lit(train_cutoff)
    train_df = observations(history).filter(is_training)
    test_df = observations(history).filter(~is_training)
    ClickModel.fit(train_df).save(store)
    scored = (
        ClickModel.load(store)
        .score(test_df)
        .select(*SEARCH_HISTORY.key, "clicks", "expected_clicks")
    )
    with_median = scored.withColumn(
        "median", train_df.agg(percentile_approx("clicks", 0.5)).scalar()
    )
    store[CLICK_ERRORS].replace(
        with_median.selectExpr(
            "count(*) AS test_rows",
            "avg(abs(clicks - expected_clicks)) AS model_error",
            "avg(abs(clicks - median)) AS baseline_error",
        )
    )
    return scored
