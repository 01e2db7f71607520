"""Scoring jobs with the fixed linear models of score_models / model_terms, or a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import alerts as alert_ops
from txnguard.operators.cleaning import labelled_rows, valid_rows
from txnguard.operators.metrics import confusion_counts
from txnguard.operators.persistence import load_model, save_model
from txnguard.operators.ranking import feature_importance as _importance, top_features as _top
from txnguard.operators.scoring import LinearRiskModel, model_from_tables, models_from_tables, score_with_models
from txnguard.schema import ID_COL, LABEL
from txnguard.session import work_path
from txnguard.sources import tables
from txnguard.functions.sqltext import LABELLED_CTE, VALID_CTE, margins_cte


def load_fixed_model(spark: SparkSession, data_dir: str, model_id: int = 1) -> LinearRiskModel:
    return model_from_tables(tables.score_models(spark, data_dir), tables.model_terms(spark, data_dir), model_id)


def load_fixed_models(spark: SparkSession, data_dir: str) -> list[LinearRiskModel]:
    return models_from_tables(tables.score_models(spark, data_dir), tables.model_terms(spark, data_dir))


def alert_store_path(spark: SparkSession, model_id: int) -> str:
    return work_path(spark, "alerts", f"model_{model_id}")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and prediction of every distinct valid transaction under every model."""
    valid = valid_rows(tables.card_txns(spark, data_dir))
    scored = score_with_models(valid, load_fixed_models(spark, data_dir), keep=[ID_COL], distinct=ID_COL)
    return scored.select("model_id", ID_COL, "margin", "probability", "prediction")


def batch_score_table(spark: SparkSession, data_dir: str, model_id: int = 1, path: str | None = None) -> DataFrame:
    """Score the history, replace the alert table, and return it (txn_id, Time, Amount, Prediction)."""
    model = load_fixed_model(spark, data_dir, model_id)
    target = path or alert_store_path(spark, model_id)
    alert_ops.write_alert_table(spark, model, tables.card_txns(spark, data_dir), target)
    return alert_ops.read_alert_table(spark, target)


def alert_feed(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Batch-score the history into the store, then serve every stored alert as one JSON record."""
    target = alert_store_path(spark, model_id)
    model = load_fixed_model(spark, data_dir, model_id)
    alert_ops.write_alert_table(spark, model, tables.card_txns(spark, data_dir), target)
    return alert_ops.alert_records(alert_ops.read_alert_table(spark, target))


def csv_export_alerts(spark: SparkSession, data_dir: str, model_id: int = 1, path: str | None = None) -> DataFrame:
    """Write the batch alerts as one headed CSV file and return its lines."""
    model = load_fixed_model(spark, data_dir, model_id)
    target = path or work_path(spark, "exports", f"alerts_model_{model_id}.csv")
    alerts = alert_ops.flagged_alerts(model, tables.card_txns(spark, data_dir))
    alert_ops.export_alerts_csv(alerts, target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def model_save_load(spark: SparkSession, data_dir: str, model_id: int = 1, path: str | None = None) -> DataFrame:
    """Save a model (scaler and weights together), reload it in a new session, score with both."""
    model = load_fixed_model(spark, data_dir, model_id)
    target = path or work_path(spark, "models", f"fixed_{model_id}")
    save_model(spark, model, target)
    fresh = spark.newSession()
    loaded = load_model(fresh, target)
    valid = valid_rows(tables.card_txns(spark, data_dir))
    before_margin = model.margin_col()
    after_margin = loaded.margin_col()
    prob_b = LinearRiskModel.probability_of(before_margin)
    prob_a = LinearRiskModel.probability_of(after_margin)
    return valid.select(
        ID_COL,
        before_margin.alias("margin_before"),
        after_margin.alias("margin_after"),
        model.prediction_of(prob_b).alias("prediction_before"),
        loaded.prediction_of(prob_a).alias("prediction_after"),
    ).dropDuplicates([ID_COL])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual x predicted counts per model over distinct labelled rows, all four cells present even without such rows."""
    models = load_fixed_models(spark, data_dir)
    labelled = labelled_rows(tables.card_txns(spark, data_dir))
    scored = score_with_models(labelled, models, keep=[LABEL], distinct=ID_COL)
    cells = spark.createDataFrame([(m.model_id, a, p) for m in models for a in (0.0, 1.0) for p in (0.0, 1.0)],
                                  "model_id long, actual double, predicted double")
    counts = confusion_counts(scored, LABEL, "prediction", ["model_id"])
    return cells.join(counts, ["model_id", "actual", "predicted"], "left").select(
        "model_id", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def feature_importance(spark: SparkSession, data_dir: str, model_id: int = 1, export_path: str | None = None) -> DataFrame:
    """|weight| per feature of a model, ranked; also exported as a headed CSV (Feature, Importance)."""
    model = load_fixed_model(spark, data_dir, model_id)
    ranked = _importance(spark, model)
    target = export_path or work_path(spark, "exports", f"feature_importance_model_{model_id}.csv")
    ranked.orderBy("rank").select("Feature", "Importance").coalesce(1).write.mode("overwrite").option(
        "header", True).csv(target)
    return ranked


def top_features(spark: SparkSession, data_dir: str, model_id: int = 1, k: int = 10) -> DataFrame:
    """The k most important features of a model."""
    return _top(spark, load_fixed_model(spark, data_dir, model_id), k)


# ---- reference SQL (DuckDB) stating what the jobs above return --------------------------------

SCORE_TRANSACTIONS_SQL = f"""
WITH {VALID_CTE}, {margins_cte('valid')}
SELECT model_id, txn_id, margin, probability, prediction FROM scored
"""

_ALERTS_SQL = f"""
WITH {VALID_CTE}, {margins_cte('valid')}
SELECT s.txn_id, v."Time", v."Amount", 1.0::DOUBLE AS "Prediction"
FROM scored s JOIN valid v USING (txn_id)
WHERE s.model_id = 1 AND s.prediction = 1.0
"""

BATCH_SCORE_TABLE_SQL = _ALERTS_SQL

MODEL_SAVE_LOAD_SQL = f"""
WITH {VALID_CTE}, {margins_cte('valid')}
SELECT txn_id, margin AS margin_before, margin AS margin_after,
       prediction AS prediction_before, prediction AS prediction_after
FROM scored WHERE model_id = 1
"""

CONFUSION_MATRIX_SQL = f"""
WITH {LABELLED_CTE}, {margins_cte('labelled', 'Class')},
cells AS (SELECT m.model_id, a.actual, p.predicted
          FROM (SELECT model_id FROM score_models) m,
               (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) a(actual), (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) p(predicted)),
counts AS (SELECT model_id, "Class" AS actual, prediction AS predicted, count(*) AS n
           FROM scored GROUP BY ALL)
SELECT c.model_id, c.actual, c.predicted, coalesce(n.n, 0)::BIGINT AS n
FROM cells c LEFT JOIN counts n USING (model_id, actual, predicted)
"""

FEATURE_IMPORTANCE_SQL = """
WITH t AS (SELECT DISTINCT model_id, position, feature, weight FROM model_terms WHERE model_id = 1)
SELECT feature AS "Feature", abs(weight) AS "Importance",
       (row_number() OVER (ORDER BY abs(weight) DESC, feature COLLATE "C" ASC))::INTEGER AS rank
FROM t
"""

TOP_FEATURES_SQL = f"""
SELECT rank, "Feature", "Importance" FROM ({FEATURE_IMPORTANCE_SQL}) WHERE rank <= 10
"""
