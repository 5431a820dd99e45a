"""Naive Bayes classifiers that cross-check reported aircraft types and the feed's plausibility flags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from beaconry.functions.beacons import FROM_AIRCRAFT
from beaconry.functions.time import elapsed_micros, timestamp_literal, utc_date
from beaconry.operators.bayes import Feature, NaiveBayes
from beaconry.operators.relational import aggregate
from beaconry.storage.scratch import materialize

HELD_OUT_SENDERS = "right(src_call, 1) IN ('0', '1', '2', '3')"

# Daily flight behaviour per sender. Sums use exact arithmetic so that results do not depend on row order.
_BEHAVIOUR_AGGS = (
    "max(speed) AS top_speed",
    "try_divide(sum(bigint(speed) * speed), sum(speed)) AS cruise_speed",
    "bigint(max(altitude)) - min(altitude) AS altitude_span",
    "max(climb_rate) AS best_climb",
    "-bigint(min(climb_rate)) AS worst_sink",
    "avg(abs(bigint(climb_rate))) AS vertical_activity",
    "avg(abs(try_cast(turn_rate AS decimal(9, 2)))) AS turning",
)
_FLIGHT_FEATURES = (
    Feature("log1p(top_speed)", 1.5, 6.3, 40),
    Feature("log1p(cruise_speed)", 1.5, 6.3, 40),
    Feature("log1p(altitude_span)", 4, 11, 14),
    Feature("log1p(best_climb)", 4, 9, 15),
    Feature("log1p(worst_sink)", 4, 9, 15),
    Feature("log1p(vertical_activity)", 3, 8, 20),
    Feature("sqrt(turning)", 0, 2.4, 16),
)

_RECEPTION_FEATURES = (
    Feature(f"asinh({elapsed_micros('receiver_ts', 'ts')} / 1000000)", -4, 10, 28),
    Feature("log1p(distance)", 6, 14, 24),
    Feature("normalized_quality", 0, 60, 15),
    Feature("error", 0, 8, 8),
    Feature("abs(frequency_offset)", 0, 20, 10),
)


def aircraft_types(
    positions: DataFrame, holdout_condition: str = HELD_OUT_SENDERS
) -> DataFrame:
    """Return each sender's daily configured type (``label``) and the type inferred from its behaviour (``predicted``).

    Senders matching ``holdout_condition`` are excluded from training.
    """
    type_counts = ", ".join(
        f"count_if(aircraft_type = {code})" for code in range(1, 16)
    )
    daily_features = materialize(
        aggregate(
            positions.filter(
                f"{FROM_AIRCRAFT} AND aircraft_type BETWEEN 1 AND 15 AND speed IS NOT NULL"
            ),
            ["src_call", f"{utc_date('ts')} AS day"],
            f"smallint(array_position(array({type_counts}), greatest({type_counts}))) AS label",
            f"{holdout_condition} AS is_test",
            *_BEHAVIOUR_AGGS,
        )
    )
    model = NaiveBayes.train(
        daily_features.filter("NOT is_test"), _FLIGHT_FEATURES, "label"
    )
    return model.with_evidence(daily_features).selectExpr(
        "src_call",
        "day",
        "label",
        "is_test",
        f"smallint({model.best_label()}) AS predicted",
    )


def score_suspect_receptions(positions: DataFrame, train_until: datetime) -> DataFrame:
    """Score each reception's probability of being implausible, training on the feed's flags before ``train_until``."""
    receptions = positions.filter(FROM_AIRCRAFT).selectExpr(
        "*",
        "plausibility <> 0 AS doubtful",
        f"ts >= {timestamp_literal(train_until)} AS is_test",
    )
    model = NaiveBayes.train(
        receptions.filter("NOT is_test AND doubtful IS NOT NULL"),
        _RECEPTION_FEATURES,
        "doubtful",
    )
    return model.with_evidence(receptions).selectExpr(
        "ts",
        "src_call",
        "receiver",
        "doubtful",
        "is_test",
        f"{model.probability(1)} AS score",
    )
