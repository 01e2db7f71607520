"""Feature and label checks as plain column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnguard.schema import FEATURES, LABEL


def any_null(features: Sequence[str] = FEATURES) -> Column:
    return F.expr(" OR ".join(f"`{f}` IS NULL" for f in features))


def any_nan(features: Sequence[str] = FEATURES) -> Column:
    return F.expr(" OR ".join(f"isnan(`{f}`)" for f in features))


def features_valid(features: Sequence[str] = FEATURES) -> Column:
    """True when every feature is present and not NaN."""
    return F.expr(" AND ".join(f"`{f}` IS NOT NULL AND NOT isnan(`{f}`)" for f in features))


def label_valid(label: str = LABEL) -> Column:
    return F.col(label).isin(0.0, 1.0)


def invalid_reason(features: Sequence[str] = FEATURES, label: str = LABEL) -> Column:
    """First reason a history row cannot be trained on, or null when it is valid."""
    return (
        F.when(any_null(features), F.lit("null_feature"))
        .when(any_nan(features), F.lit("nan_feature"))
        .when(F.col(label).isNull(), F.lit("no_label"))
        .when(~label_valid(label), F.lit("bad_label"))
    )
