"""One-step-ahead forecasts from each key's last three values.

A naive last-value forecast is wrong twice per spike: at the spike and just after it. This model
starts from the median of the three lags, which is robust to a single spike, and uses ridge regression to
weight each lag's deviation from it, with separate weights for small deviations (drift) and large ones (spikes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when

from heatwire.model import READING_FIELDS, FieldMapping, is_finite
from heatwire.operators.timeline import Timeline, nth_smallest
from heatwire.storage import materialize

_LAG_COLUMNS = ["_lag_1", "_lag_2", "_lag_3"]


@dataclass(frozen=True)
class Forecaster:
    """Fitted weights, and the deviation from the median above which a value counts as a spike."""

    weights: tuple[float, ...]
    spike: float

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        spike_threshold: float = 5.0,
        reg_param: float = 1.0,
        fields: FieldMapping = READING_FIELDS,
    ) -> Forecaster:
        """Fit on rows from :func:`with_lag_values`, building the normal equations in one aggregation."""
        terms = [*_build_features(spike_threshold), col(fields.value) - _lag_median()]
        names = [f"x{index}" for index in range(len(terms))]
        design_df = history.select(
            *[term.alias(name) for term, name in zip(terms, names)]
        )
        products = design_df.selectExpr(
            *[f"sum({row} * {column})" for row in names[:-1] for column in names]
        ).first()
        sums = np.nan_to_num(
            np.array(products, dtype=float), posinf=0, neginf=0
        ).reshape(-1, len(terms))
        weights = np.linalg.lstsq(
            sums[:, :-1] + reg_param * np.eye(len(sums)), sums[:, -1], rcond=None
        )[0]
        return cls(tuple(weights.tolist()), spike_threshold)

    def prediction(self) -> Column:
        """Return the forecast expression for rows from :func:`with_lag_values`."""
        estimate = _lag_median() + sum(
            feature * weight
            for feature, weight in zip(_build_features(self.spike), self.weights)
        )
        return when(is_finite(estimate), estimate).otherwise(_lag_median())


def with_lag_values(
    rows: DataFrame, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Add each key's three previous values in arrival order, dropping rows with fewer than three."""
    timeline = Timeline(rows, [fields.key], [fields.order])
    input_df = rows.select(fields.order, fields.key, fields.value)
    return timeline.lagged(input_df, col(fields.value), _LAG_COLUMNS).where(
        isnotnull(_LAG_COLUMNS[-1])
    )


def backtest(
    rows: DataFrame, training_percent: int = 80, fields: FieldMapping = READING_FIELDS
) -> DataFrame:
    """Train on the earliest rows by arrival order and add ``predicted`` to holdout rows with enough history."""
    holdout_start = nth_smallest(
        rows, fields.order, lambda n: n * training_percent // 100
    )
    is_holdout = col(fields.order) >= lit(holdout_start)

    history = materialize(with_lag_values(rows, fields))
    forecaster = Forecaster.fit(history.where(~is_holdout), fields=fields)
    return (
        history.where(is_holdout)
        .withColumn("predicted", forecaster.prediction())
        .drop(*_LAG_COLUMNS)
    )


def _lag_median() -> Column:
    lag_1, lag_2, lag_3 = _LAG_COLUMNS
    return greatest(least(lag_1, lag_2), least(greatest(lag_1, lag_2), lag_3))


def _build_features(spike_threshold: float) -> list[Column]:
    deviations = [col(lag) - _lag_median() for lag in _LAG_COLUMNS]
    drift_features = [
        when(F.abs(deviation) <= spike_threshold, deviation).otherwise(0.0)
        for deviation in deviations
    ]
    return [
        *drift_features,
        *[deviation - drift for deviation, drift in zip(deviations, drift_features)],
    ]
