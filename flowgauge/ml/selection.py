"""Model selection for the tunnel classifier: cross-validation and daily backtests."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate, product
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, count_if, lit, when
from pyspark.sql.types import DecimalType

from flowgauge.functions.flows import flow_day
from flowgauge.ml.evaluation import confusion_aggregates, hard_auc, aggregate_to_rows
from flowgauge.ml.examples import with_fold
from flowgauge.ml.logistic import fit
from flowgauge.ml.models import row_margin
from flowgauge.ml.retraining import daily_moments, fit_expanding_windows
from flowgauge.session import parallel_map, create_local_df
from flowgauge.storage import cached

CANDIDATE_REG_PARAMS = (Decimal("0.002"), Decimal("0.02"), Decimal("0.2"))

_CACHED_ROWS_PER_CORE = 400_000
# Limits task memory and output size, since each day needs a 47 kB Hessian.
_DAYS_PER_BATCH = 64
_DAILY_MODELS_SCHEMA = "day DATE, intercept DOUBLE, weights ARRAY<DOUBLE>"
_BACKTEST_SCHEMA = (
    "day DATE, n_train BIGINT, n_test BIGINT, n_positive BIGINT, accuracy_pct DOUBLE"
)


def _fit_parallelism(df: DataFrame) -> int:
    """Return how many fits to run concurrently: fewer for large inputs, as each caches a copy."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_cores, n_cores * _CACHED_ROWS_PER_CORE // (df.count() + 1)))


def _decimal_type(values: Sequence[Decimal]) -> DecimalType:
    scale = max(0, *(-value.as_tuple().exponent for value in values))
    return DecimalType(len(str(int(max(values)))) + scale, scale)


def _select_best_reg_param(results: Sequence[Row]) -> Decimal:
    def ranking_key(reg_param: Decimal) -> tuple[float, Decimal]:
        aucs = [row.hard_auc for row in results if row.strength == reg_param]
        return fmean([auc for auc in aucs if auc is not None] or [0.0]), reg_param

    return max((row.strength for row in results), key=ranking_key)


def cross_validate(
    examples: DataFrame,
    reg_params: Sequence[Decimal] = CANDIDATE_REG_PARAMS,
    n_folds: int = 3,
) -> DataFrame:
    """Return confusion counts per regularisation strength and held-out fold, counted in one pass.

    ``chosen`` marks the strength with the best mean ``hard_auc``; ties go to the strongest penalty.
    """
    spark = examples.sparkSession
    with cached(
        with_fold(examples, n_folds).select("fold", "label", "features")
    ) as folds_df:

        def build_fold_aggregates(trial: tuple[Decimal, int]) -> list[Column]:
            reg_param, fold = trial
            train_df = folds_df.filter(col("fold") != fold)
            model = fit(train_df, float(reg_param))
            return [
                lit(reg_param).cast(_decimal_type(reg_params)).alias("strength"),
                lit(fold).alias("fold"),
                *confusion_aggregates(when(col("fold") == fold, model.prediction())),
            ]

        trials = product(reg_params, range(1, n_folds + 1))
        aggregates = parallel_map(
            spark, build_fold_aggregates, trials, _fit_parallelism(folds_df)
        )
        metrics_df = aggregate_to_rows(folds_df, aggregates).withColumn(
            "hard_auc", hard_auc()
        )
        results = metrics_df.collect()

    results_df = create_local_df(spark, results, metrics_df.schema.toDDL())
    return results_df.withColumn(
        "chosen", col("strength") == _select_best_reg_param(results)
    )


def daily_backtest(examples: DataFrame) -> DataFrame:
    """Compute each UTC day's accuracy using a model fitted on all earlier days.

    Days whose training data lacks one of the labels are omitted. There is at most one fit per day,
    and the fits share their passes over the data.
    """
    spark = examples.sparkSession
    is_correct = (row_margin() > 0).cast("int") == col("label")
    rows = []
    with cached(
        examples.select(flow_day().alias("day"), "label", "features").dropna()
    ) as df:
        moments_by_day = daily_moments(df)
        windows = zip(list(moments_by_day)[1:], accumulate(moments_by_day.values()))
        valid_windows = [
            (day, moments)
            for day, moments in windows
            if 0 < moments.n_positive < moments.n_rows
        ]
        for start in range(0, len(valid_windows), _DAYS_PER_BATCH):
            batch = valid_windows[start : start + _DAYS_PER_BATCH]
            fitted = zip(batch, fit_expanding_windows(df, batch))
            models = [
                (day, model.intercept, model.weights) for (day, _), model in fitted
            ]
            test_df = df.join(
                broadcast(create_local_df(spark, models, _DAILY_MODELS_SCHEMA)), "day"
            )
            n_correct = dict(test_df.groupBy("day").agg(count_if(is_correct)).collect())
            for day, moments in batch:
                n_test, n_positive = (
                    moments_by_day[day].n_rows,
                    moments_by_day[day].n_positive,
                )
                rows.append(
                    (
                        day,
                        moments.n_rows,
                        n_test,
                        n_positive,
                        100 * n_correct[day] / n_test,
                    )
                )
    return create_local_df(spark, rows, _BACKTEST_SCHEMA)
