"""Flight outcome expressions shared by all reports. Null inputs never satisfy a predicate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation reason codes and their labels.
CANCELLATION_REASONS = {
    "A": "Airline/Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}

# Delay causes; each has a "<cause>_delay" column, in minutes.
DELAY_CAUSES = ("air_system", "security", "airline", "late_aircraft", "weather")


def total_delay() -> Column:
    """Sum the arrival and departure delays; null if either is null or on 32-bit overflow."""
    return F.try_add("arrival_delay", "departure_delay")


def is_on_time() -> Column:
    """Check whether the flight arrived no later than scheduled, with no grace period."""
    return F.expr("arrival_delay <= 0")


def is_delayed() -> Column:
    """Check whether the total delay is positive, which is possible even for an on-time arrival."""
    return F.expr("total_delay > 0")


def is_late_departure() -> Column:
    """Check whether the flight left the gate later than scheduled."""
    return F.expr("departure_delay > 0")


def is_cancelled() -> Column:
    """Check whether the flight is flagged as cancelled."""
    return F.expr("cancelled = 1")


def was_flown() -> Column:
    """Check whether ``cancelled`` is 0. Values other than 0 or 1 are neither flown nor cancelled."""
    return F.expr("cancelled = 0")


def has_cancellation_reason() -> Column:
    """Check for a non-null reason, even an unknown or empty one, regardless of ``cancelled``."""
    return F.expr("cancellation_reason IS NOT NULL")


def cancellation_reason_label() -> Column:
    """Map the cancellation reason code to its label; null unless the code matches exactly."""
    labels = F.create_map(
        *(F.lit(text) for pair in CANCELLATION_REASONS.items() for text in pair)
    )
    return F.try_element_at(labels, "cancellation_reason")
