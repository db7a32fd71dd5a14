"""Feature expressions of the Gold table, and the logistic scoring expression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.spec import FLAG_SPECS, TENURE_BUCKET_REST, TENURE_BUCKETS


def bucketize(c: str | Column, edges=TENURE_BUCKETS, rest: str = TENURE_BUCKET_REST) -> Column:
    """Right-closed buckets: the first edge the value does not exceed names it."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for upper, label in edges:
        out = (F.when if out is None else out.when)(c <= F.lit(upper), F.lit(label))
    return out.otherwise(F.lit(rest))


def guarded_ratio(num: str, den: str, floor: int = 1, scale: int = 2) -> Column:
    """``round(num / max(den, floor), scale)``; Spark rounds half away from zero on the
    decimal form of the double."""
    return F.round(F.col(num) / F.greatest(F.col(den), F.lit(floor)), scale)


def rounded_delta(a: str, b: Column | str, scale: int = 2) -> Column:
    b = F.col(b) if isinstance(b, str) else b
    return F.round(F.col(a) - b, scale)


def indicator(c: str, value: str) -> Column:
    """1 on exact, case-sensitive equality, else 0."""
    return F.when(F.col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def indicator_columns(specs=FLAG_SPECS) -> dict[str, Column]:
    return {name: indicator(src, value) for name, src, value in specs}


def linear_margin(intercept: float, weights: Sequence[float], features: Sequence[str]) -> Column:
    """``b + Σ w_i x_i`` as one arithmetic expression over the feature columns."""
    z = F.lit(float(intercept))
    for w, name in zip(weights, features, strict=True):
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return z


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def logistic_probability(intercept: float, weights: Sequence[float], features: Sequence[str]) -> Column:
    if intercept is None or weights is None or any(w is None or not math.isfinite(w) for w in weights):
        raise ValueError("logistic model has no usable coefficients")
    return sigmoid(linear_margin(intercept, weights, features))
