"""Least-squares regressions that return their fitted coefficients."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import materialize

# Categorical factors that delay is attributed to, mapped to the columns that hold their levels.
FACTORS = {
    "airline": "airline_name",
    "origin": "origin_airport",
    "destination": "destination_airport",
}

# An unexplained share of the variance below this is floating-point noise around a perfect fit.
_PERFECT_FIT = 1e-13


def fit_air_time_regressions(curated: DataFrame) -> DataFrame:
    """Fit each airline's air time as ``base_minutes + minutes_per_mile * distance``, with ``rmse``.

    The fit is computed from moments in a single aggregation. It is null for an airline with only
    one distinct distance, detected by comparing min and max because variance has rounding error.
    """
    distance_varies = F.min("distance") < F.max("distance")
    return (
        curated.filter("airline_name IS NOT NULL AND distance > 0 AND air_time > 0")
        .groupBy("airline_name")
        .agg(
            F.count("*").alias("flight_count"),
            F.when(distance_varies, F.regr_intercept("air_time", "distance")).alias(
                "base_minutes"
            ),
            F.when(distance_varies, F.regr_slope("air_time", "distance")).alias(
                "minutes_per_mile"
            ),
            F.covar_pop("air_time", "distance").alias("covariance"),
            F.var_pop("air_time").alias("variance"),
        )
        .withColumn("unexplained", F.expr("variance - minutes_per_mile * covariance"))
        .selectExpr(
            "* EXCEPT (covariance, variance, unexplained)",
            f"IF(unexplained < {_PERFECT_FIT} * variance, 0, sqrt(unexplained)) AS rmse",
        )
    )


def estimate_delay_effects(curated: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate the minutes of arrival delay associated with each airline, origin and destination.

    A flight's delay is modelled as the overall mean plus one effect per factor, so an airline's
    effect controls for the airports it serves. This is a ridge regression: it minimizes the squared
    errors plus ``penalty`` times the squared effects.

    Flights with the same three factor levels are aggregated into one weighted example. The penalty
    is applied as one pseudo-observation per level, which has only that level and a label of 0.
    """
    delay_totals = materialize(
        curated.filter("airline_name IS NOT NULL AND arrival_delay IS NOT NULL")
        .groupBy(*FACTORS.values())
        .agg(F.count("*").alias("n"), F.sum("arrival_delay").alias("minutes")),
        "delay-cells",
    )
    stack_args = ", ".join(
        f"'{factor}', {column}" for factor, column in FACTORS.items()
    )
    levels = materialize(
        delay_totals.selectExpr(
            "n", "minutes", f"stack({len(FACTORS)}, {stack_args}) AS (factor, member)"
        )
        .groupBy("factor", "member")
        .agg(
            F.sum("n").alias("flight_count"),
            F.expr("sum(minutes) / sum(n) AS mean_delay"),
        )
        .withColumn("terms", F.expr("array(factor || '=' || member)")),
        "delay-members",
    )
    n_levels, overall_mean = levels.selectExpr(
        "count(*)", "sum(mean_delay * flight_count) / sum(flight_count)"
    ).first()
    columns = ["factor", "member", "flight_count", "mean_delay", "effect"]
    if n_levels == 0:
        return levels.withColumn("effect", F.lit(0.0)).select(*columns)

    terms = ", ".join(f"'{factor}=' || {column}" for factor, column in FACTORS.items())
    examples = delay_totals.select(
        F.expr(f"array({terms}) AS terms"),
        (F.expr("minutes / n") - overall_mean).alias("label"),
        F.expr("DOUBLE(n) AS weight"),
    ).union(levels.select("terms", F.lit(0.0), F.lit(float(penalty))))
    stages = [
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=n_levels),
        LinearRegression(
            weightCol="weight",
            predictionCol="effect",
            fitIntercept=False,
            maxIter=1000,
            tol=1e-12,
        ),
    ]
    return Pipeline(stages=stages).fit(examples).transform(levels).select(*columns)
