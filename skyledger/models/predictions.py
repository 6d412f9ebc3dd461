"""Predict the outcomes of individual flights.

The models are regularized linear models over five schedule features. Flights that share all five
are aggregated into one weighted example, so training scans the flights once and then iterates over
a table whose size is bounded regardless of traffic. Feature hashing avoids the need for a
vocabulary and lets null and unseen values pass through without effect.

Each backtest trains on the flights before a cutoff date, saves the model, and scores the flights
on or after that date with the reloaded copy.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import (
    MINUTES_PER_HOUR,
    hhmm_to_minutes,
    date_literal,
    iso_weekday,
)
from skyledger.models.evaluation import Backtest, ranking_metrics
from skyledger.operators.curation import after_watermark, with_event_date
from skyledger.operators.versions import current_flights
from skyledger.schemas import FLIGHT_KEY, ROUTE_KEY
from skyledger.scratch import materialize, materialize_and_observe

FEATURE_COLUMNS = ("airline", *ROUTE_KEY, "departure_hour", "weekday")

# Ridge (L2) penalty. It shrinks the coefficients of rare airports and airlines towards zero.
PENALTY = 20.0

_NUM_HASH_FEATURES = 2**13

# A flight gets half weight when its delay change is this many interquartile ranges from the median.
_HALF_WEIGHT_SPREADS = 5


def fit_probability_model(flights: DataFrame, label: Column) -> PipelineModel:
    """Fit a logistic regression for a binary label. With no training data it predicts 0.5."""
    examples = (
        _with_features(flights)
        .groupBy(*FEATURE_COLUMNS, label.cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    return _fit(LogisticRegression, examples, prior_labels=[0.0, 1.0])


def predict_probability(
    model: PipelineModel, flights: DataFrame, output_col: str
) -> DataFrame:
    """Add the probability predicted by a model from ``fit_probability_model`` as ``output_col``."""
    scored = model.transform(_with_features(flights))
    return scored.select(
        *flights.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def fit_delay_model(flights: DataFrame) -> PipelineModel:
    """Fit a regression for the change in delay after take-off, which is usually negative.

    Flights get Cauchy weights centered on the median and scaled by the interquartile range. Typical
    flights keep almost full weight, while outliers such as data entry errors cannot skew the fit.
    """
    delay_change = F.col("arrival_delay") - _delay_at_take_off()
    changes = (
        _with_features(flights)
        .groupBy(*FEATURE_COLUMNS, delay_change.alias("change"))
        .count()
    )
    changes = materialize(changes.filter("change IS NOT NULL"), "delay-changes")
    [quartiles] = changes.agg(
        F.percentile("change", [0.25, 0.5, 0.75], F.col("count"))
    ).first()
    q1, median, q3 = quartiles or (0, 0, 0)
    scaled_deviation = (F.col("change") - median) / (
        _HALF_WEIGHT_SPREADS * max(1, q3 - q1)
    )
    weight = F.col("count") / (1 + scaled_deviation * scaled_deviation)
    examples = changes.groupBy(*FEATURE_COLUMNS).agg(
        (F.sum(weight * F.col("change")) / F.sum(weight)).alias("label"),
        F.sum(weight).alias("weight"),
    )
    return _fit(LinearRegression, examples, prior_labels=[0.0])


def predict_delay(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add the ``predicted_delay`` at arrival using a model from ``fit_delay_model``."""
    scored = model.transform(_with_features(flights))
    predicted = _delay_at_take_off() + F.col("prediction")
    return scored.select(*flights.columns, predicted.alias("predicted_delay"))


def backtest_late_arrival(
    flights: DataFrame, cutoff: date, model_path: str
) -> Backtest:
    """Backtest a model of late-arrival probability that uses only schedule features."""
    train, test = _train_test_split(
        flights, cutoff, ["arrival_delay"], "arrival_delay IS NOT NULL"
    )
    is_late = F.col("arrival_delay") > 0
    model = _save_and_reload(fit_probability_model(train, is_late), model_path)
    scored = predict_probability(model, test, "late_probability").withColumn(
        "is_late", is_late
    )
    predictions = materialize(
        scored.select(*FLIGHT_KEY, "is_late", "late_probability"), "scored"
    )
    return Backtest(
        predictions, ranking_metrics(predictions, "is_late", "late_probability")
    )


def backtest_cancellations(
    flights: DataFrame, cutoff: date, model_path: str
) -> Backtest:
    """Backtest a model of cancellation probability that uses only schedule features.

    The minority class is not reweighted, so the outputs remain calibrated probabilities.
    """
    train, test = _train_test_split(
        flights, cutoff, ["cancelled"], "cancelled IN (0, 1)"
    )
    model = _save_and_reload(
        fit_probability_model(train, F.col("cancelled")), model_path
    )
    scored = predict_probability(model, test, "cancel_probability")
    columns = [*FLIGHT_KEY, "cancelled", "cancel_probability"]
    predictions = materialize(scored.select(*columns), "scored")
    return Backtest(
        predictions, ranking_metrics(predictions, "cancelled", "cancel_probability")
    )


def backtest_arrival_delay(
    flights: DataFrame, cutoff: date, model_path: str
) -> Backtest:
    """Backtest arrival delay predictions made at take-off, with departure delay as the baseline."""
    columns = ["arrival_delay", "departure_delay", "taxi_out"]
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    train, test = _train_test_split(flights, cutoff, columns, all_not_null)
    model = _save_and_reload(fit_delay_model(train), model_path)
    scored = predict_delay(model, test).select(*FLIGHT_KEY, *columns, "predicted_delay")
    errors = F.struct(
        F.expr(
            "avg(abs(arrival_delay - predicted_delay)) AS model_mean_absolute_error"
        ),
        F.expr(
            "avg(abs(arrival_delay - DOUBLE(departure_delay))) AS baseline_mean_absolute_error"
        ),
    )
    scored, metrics = materialize_and_observe(scored, "scored", errors)
    return Backtest(scored.drop("departure_delay", "taxi_out"), metrics.asDict())


def _with_features(flights: DataFrame) -> DataFrame:
    hour = F.floor(hhmm_to_minutes("scheduled_departure") / MINUTES_PER_HOUR)
    return flights.withColumns(
        {"departure_hour": hour, "weekday": iso_weekday("event_date")}
    )


def _delay_at_take_off() -> Column:
    return F.expr("DOUBLE(departure_delay) + taxi_out")


def _train_test_split(
    flights: DataFrame, cutoff: date, outcome_cols: Sequence[str], condition: str
) -> tuple[DataFrame, DataFrame]:
    """Split current flights matching ``condition`` into train (before the cutoff) and test sets."""
    columns = ["destination_airport", "scheduled_departure", *outcome_cols]
    records = with_event_date(flights)
    train = current_flights(
        records.filter(F.col("event_date") < date_literal(cutoff)), columns
    )
    test = current_flights(
        after_watermark(records, cutoff - timedelta(days=1)), columns
    )
    return train.filter(condition), test.filter(condition)


def _fit(
    estimator_cls: Callable[..., Estimator],
    examples: DataFrame,
    prior_labels: list[float],
) -> PipelineModel:
    """Fit a pipeline of feature hashing and the given estimator to weighted examples.

    One featureless example per prior label keeps the problem well defined when there are no flights
    or all of them have the same label.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(prior_labels)).alias("label"), F.lit(1).alias("weight")
    )
    examples = examples.unionByName(prior, allowMissingColumns=True)
    examples, total_weight = materialize_and_observe(
        examples, "examples", F.sum("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        categoricalCols=list(FEATURE_COLUMNS),
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )
    estimator = estimator_cls(
        weightCol="weight",
        regParam=PENALTY / total_weight,
        standardization=False,
        maxIter=25,
    )
    return Pipeline(stages=[hasher, estimator]).fit(examples)


def _save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.save(path)
    return PipelineModel.load(path)
