"""Shared fragments of the reference SQL (DuckDB dialect) that state what jobs return.

Each job module keeps its own reference query as a top-level constant built
from these fragments; the tests run it in DuckDB over the same Parquet tables
(registered as views named after the tables) and compare with the Spark job.
"""

from __future__ import annotations

from txnguard.schema import FEATURES


def q(name: str) -> str:
    return f'"{name}"'


FEATURE_LIST = ", ".join(q(f) for f in FEATURES)

def is_nan(col: str) -> str:
    """NaN test that does not depend on isnan (NaN is the one value neither finite nor infinite)."""
    return f"(NOT isfinite({col}) AND NOT isinf({col}))"


FEATURES_VALID = " AND ".join(f"{q(f)} IS NOT NULL AND NOT {is_nan(q(f))}" for f in FEATURES)

# Distinct transactions whose 30 features are present and not NaN.
VALID_CTE = f"""valid AS (
  SELECT * FROM card_txns WHERE {FEATURES_VALID}
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) = 1
)"""

# Valid transactions labelled 0 or 1.
LABELLED_CTE = f"""labelled AS (
  SELECT * FROM card_txns WHERE {FEATURES_VALID} AND "Class" IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) = 1
)"""


def margins_cte(source: str, extra: str = "") -> str:
    """margins(model_id, txn_id, margin, threshold[, extra]) for every model over ``source`` rows."""
    extra_sel = f", {extra}" if extra else ""
    extra_grp = f", l.{extra}" if extra else ""
    return f"""terms AS (SELECT DISTINCT model_id, position, feature, weight, center, scale FROM model_terms),
long_rows AS (
  UNPIVOT (SELECT txn_id{extra_sel}, {FEATURE_LIST} FROM {source}) ON {FEATURE_LIST} INTO NAME feature VALUE x
),
margins AS (
  SELECT m.model_id, l.txn_id{extra_grp}, m.threshold,
         m.intercept + sum(t.weight * CASE WHEN t.scale = 0 THEN 0 ELSE (l.x - t.center) / t.scale END) AS margin
  FROM long_rows l JOIN terms t ON t.feature = l.feature JOIN score_models m ON m.model_id = t.model_id
  GROUP BY m.model_id, l.txn_id{extra_grp}, m.threshold, m.intercept
),
scored AS (
  SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability,
         CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS prediction
  FROM margins
)"""


def feature_positions_cte() -> str:
    rows = ", ".join(f"('{f}', {i + 1})" for i, f in enumerate(FEATURES))
    return f"positions(feature, position) AS (VALUES {rows})"
