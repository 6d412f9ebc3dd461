"""Detect flights with anomalous durations, taxi times or distance for their route and season.

Each measure gets a robust z-score. Its center and spread are estimated from quartiles, which are
insensitive to outliers. Two derived measures cross-check the others: the elapsed minutes not
explained by taxi and air time, and the minutes per mile. A flight's anomaly score is the L2 norm of
its z-scores, so either one extreme value or several moderate ones raise it. Every completed flight
is scored: the smaller the sample for a season or route, the more its estimates are shrunk towards
those of the route, of its distance band, and of all routes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.outcomes import was_flown
from skyledger.operators.versions import current_flights
from skyledger.schemas import FLIGHT_KEY, ROUTE_KEY
from skyledger.scratch import materialize

# Minimum spread per measure. Without this floor, a route with no variance would make the slightest
# deviation look extreme. All but the last are relative (log scale).
MIN_SPREAD = {
    "scheduled_time": 0.08,
    "elapsed_time": 0.08,
    "air_time": 0.06,
    "taxi_out": 0.30,
    "taxi_in": 0.40,
    "distance": 0.02,
    "minutes_per_mile": 0.08,
    "unexplained_minutes": 4.0,
}
_DERIVED_MEASURES = {
    "minutes_per_mile": "IF(distance > 0, air_time / distance, NULL)",
    "unexplained_minutes": "DOUBLE(elapsed_time) - taxi_out - air_time - taxi_in",
}

# Approximate value of a measure given the route distance, used to make routes comparable.
_DISTANCE_BASELINES = {
    "scheduled_time": "45 + miles / 8",
    "elapsed_time": "45 + miles / 8",
    "air_time": "20 + miles / 8",
    "distance": "miles",
    "minutes_per_mile": "(20 + miles / 8) / miles",
}

# Sample size at which a group's own estimate and its parent group's have equal weight.
_HALF_WEIGHT_FLIGHTS = 10

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_SEASON = "array('winter', 'spring', 'summer', 'autumn')[month(event_date) % 12 DIV 3]"


def route_norms(legs: DataFrame) -> DataFrame:
    """Estimate each measure's scaled ``usual_`` value and log ``spread_`` per route and season.

    ``basis`` names the most specific group with enough flights to outweigh its parent groups.
    """
    stats = materialize(_seasonal_quartiles(legs), "route-quartiles")
    norm_cols = [
        f"{stat}_{measure}" for measure in MIN_SPREAD for stat in ("usual", "spread")
    ]
    weight = F.col("n") * _credibility_weight(F.col("n"))

    def weighted_mean(column: str, over=lambda agg: agg) -> Column:
        return over(F.sum(weight * F.col(column))) / over(
            F.sum(F.when(F.isnotnull(column), weight))
        )

    def shrink(prior: Column, estimate: Column, flight_count: Column) -> Column:
        return F.coalesce(
            prior + _credibility_weight(flight_count) * (estimate - prior), prior
        )

    global_means = stats.agg(*map(weighted_mean, norm_cols)).first()
    stats = stats.withColumns(
        {
            f"wider_{c}": F.lit(value).cast("double")
            for c, value in zip(norm_cols, global_means, strict=True)
        }
    )
    for group in ("band", "route"):
        window = Window.partitionBy(group)
        stats = stats.withColumn(f"{group}_n", F.sum("n").over(window))
        means = {
            c: weighted_mean(c, lambda agg, w=window: agg.over(w)) for c in norm_cols
        }
        stats = stats.withColumns(
            {
                f"wider_{c}": shrink(F.col(f"wider_{c}"), means[c], F.col(f"{group}_n"))
                for c in norm_cols
            }
        )
    stats = stats.withColumns(
        {c: shrink(F.col(f"wider_{c}"), F.col(c), F.col("n")) for c in norm_cols}
    )
    return stats.selectExpr(
        "route",
        "season",
        f"""CASE WHEN n >= {_HALF_WEIGHT_FLIGHTS} THEN 'route and season'
                 WHEN route_n >= {_HALF_WEIGHT_FLIGHTS} THEN 'route' ELSE 'other routes' END AS basis""",
        *(
            f"coalesce(usual_{m} + {_log_distance_baseline(m)}, median_{m}) AS usual_{m}"
            for m in MIN_SPREAD
        ),
        *(f"spread_{m}" for m in MIN_SPREAD),
    )


def detect_anomalous_flights(flights: DataFrame, threshold: float = 7.0) -> DataFrame:
    """Return the completed flights with an ``anomaly_score`` of at least ``threshold``.

    ``main_measure`` is the measure that contributes most, shown with its observed and usual value.
    A null measure contributes nothing.
    """
    raw_measures = [
        measure for measure in MIN_SPREAD if measure not in _DERIVED_MEASURES
    ]
    legs = materialize(
        current_flights(
            flights, ["destination_airport", "cancelled", "diverted", *raw_measures]
        )
        .filter(was_flown() & (F.col("diverted") == 0))
        .selectExpr(
            *FLIGHT_KEY,
            f"struct({', '.join(ROUTE_KEY)}) AS route",
            f"{_SEASON} AS season",
            *(f"DOUBLE({_DERIVED_MEASURES.get(m, m)}) AS {m}" for m in MIN_SPREAD),
        ),
        "completed-flights",
    )
    norms = materialize(route_norms(legs), "route-norms")
    squared_z_scores = [
        f"coalesce(pow(({_scale_measure(m)} - usual_{m}) / exp(spread_{m}), 2), 0)"
        for m in MIN_SPREAD
    ]
    usual_values = [
        F.col(f"usual_{m}") if _is_linear(m) else F.exp(f"usual_{m}")
        for m in MIN_SPREAD
    ]
    main_index = F.expr("INT(array_position(squares, array_max(squares)))")
    return (
        legs.join(norms, ["route", "season"])
        .filter(f"{' + '.join(squared_z_scores)} >= {threshold**2}")
        .withColumn("squares", F.array(*map(F.expr, squared_z_scores)))
        .select(
            *FLIGHT_KEY,
            "route.destination_airport",
            "season",
            "basis",
            F.expr(
                "sqrt(aggregate(squares, 0D, (total, x) -> total + x)) AS anomaly_score"
            ),
            F.element_at(F.lit(list(MIN_SPREAD)), main_index).alias("main_measure"),
            F.element_at(F.array(*MIN_SPREAD), main_index).alias("observed_value"),
            F.element_at(F.array(*usual_values), main_index).alias("usual_value"),
        )
    )


def _seasonal_quartiles(legs: DataFrame) -> DataFrame:
    """Compute each measure's distance-adjusted median and log spread per route and season."""
    quartiles = [
        f"percentile_approx({_scale_measure(m)}, array(.25, .5, .75), 1000) AS {m}"
        for m in MIN_SPREAD
    ]
    valid_distance = F.when(
        F.col("distance")[1] > 0, F.struct("n", F.col("distance")[1].alias("log"))
    )
    norm_exprs = []
    for m, min_spread in MIN_SPREAD.items():
        spread = f"ln(greatest(({m}[2] - {m}[0]) / {_NORMAL_IQR}, {min_spread})) AS spread_{m}"
        norm_exprs += [
            f"{m}[1] AS median_{m}",
            f"{m}[1] - {_log_distance_baseline(m)} AS usual_{m}",
            spread,
        ]
    return (
        legs.groupBy("route", "season")
        .agg(F.count("*").alias("n"), *map(F.expr, quartiles))
        .withColumn(
            "miles",
            F.exp(F.max(valid_distance).over(Window.partitionBy("route"))["log"]),
        )
        .selectExpr(
            "route", "season", "n", "miles", "floor(log2(miles)) AS band", *norm_exprs
        )
    )


def _credibility_weight(flight_count: Column) -> Column:
    return 1 / (1 + F.pow(_HALF_WEIGHT_FLIGHTS / flight_count, 2))


def _log_distance_baseline(measure: str) -> str:
    return f"ln({_DISTANCE_BASELINES.get(measure, 1)})"


def _is_linear(measure: str) -> bool:
    return measure == "unexplained_minutes"


def _scale_measure(measure: str) -> str:
    """Log-transform a measure unless it is linear. Non-positive values map to an extreme low."""
    return (
        measure
        if _is_linear(measure)
        else f"ln(IF({measure} < 0.01, 0.01D, {measure}))"
    )
