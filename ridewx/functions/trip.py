"""Trip feature expressions used to build the trip fact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewx.functions.timecols import whole_epoch_seconds

# Miles to kilometres, as the fact's distance bands have always used it.
MILES_TO_KM = 1.609

# Distance band labels for km <= 2, km <= 5 and everything else (null included).
DISTANCE_BAND_LABELS = ("0-2 km", "2-5 km", ">5 km")

# Payment codes and their labels; any other code, or null, is "Other/Unknown".
PAYMENT_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_DEFAULT = "Other/Unknown"

# Weekday names for Spark's dayofweek 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ("Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start, end) -> Column:
    """Minutes from ``start`` to ``end``: whole-second difference over 60; may be negative."""
    return (whole_epoch_seconds(end) - whole_epoch_seconds(start)) / F.lit(60.0)


def distance_km(miles, factor: float = MILES_TO_KM) -> Column:
    """Convert miles to kilometres."""
    return _col(miles) * F.lit(factor)


def distance_band(km, edges: Sequence[float] = (2.0, 5.0),
                  labels: Sequence[str] = DISTANCE_BAND_LABELS) -> Column:
    """Band a distance in km; upper edges are inclusive and null lands in the last band."""
    km = _col(km)
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when(km <= F.lit(edge), label) if expr is None
                else expr.when(km <= F.lit(edge), label))
    return expr.otherwise(labels[len(edges)])


def tip_percentage(tip, fare) -> Column:
    """``tip / fare * 100`` when the fare is positive, else 0 (null fare too)."""
    fare = _col(fare)
    return F.when(fare > 0, (_col(tip) / fare) * F.lit(100.0)).otherwise(F.lit(0.0))


def pickup_hour_of_day(ts) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(_col(ts))


def pickup_weekday(ts, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Weekday name for Sunday to Saturday; null for a null time.

    ``get`` on a literal array returns null for a null index, unlike
    ``element_at``.
    """
    return F.get(F.array(*[F.lit(n) for n in names]), F.dayofweek(_col(ts)) - 1)


def payment_label(code, labels: Mapping[int, str] = PAYMENT_LABELS,
                  default: str = PAYMENT_DEFAULT) -> Column:
    """Label a payment code; unknown and null codes get ``default``."""
    pairs = []
    for key, value in labels.items():
        pairs += [F.lit(int(key)).cast("bigint"), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(code).cast("bigint")), F.lit(default))


def trip_feature_columns(pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime",
                         distance="trip_distance", tip="tip_amount", fare="fare_amount",
                         payment="payment_type") -> dict[str, Column]:
    """The six fact features, in fact column order, ready for ``withColumns``."""
    return {
        "distance_band": distance_band(distance_km(distance)),
        "duration_minutes": duration_minutes(pickup, dropoff),
        "tip_percentage": tip_percentage(tip, fare),
        "pickup_hour_of_day": pickup_hour_of_day(pickup),
        "pickup_weekday": pickup_weekday(pickup),
        "payment_label": payment_label(payment),
    }
