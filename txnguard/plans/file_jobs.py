"""Jobs over headed CSV files at a path: scoring them, and retraining on a labelled one."""

from __future__ import annotations

from dataclasses import replace
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.csvtext import is_finite, parse_number
from txnguard.operators import splits
from txnguard.operators.cleaning import labelled_transactions, quarantine_rows
from txnguard.operators.features import cast_label
from txnguard.operators.metrics import exact_auc
from txnguard.operators.persistence import promote
from txnguard.operators.scoring import LinearRiskModel, score_with_models
from txnguard.operators.tuning import tune_elasticnet_auc
from txnguard.schema import FEATURES, ID_COL, LABEL
from txnguard.sources.csv_files import read_csv_files


def score_csv_files(spark: SparkSession, model: LinearRiskModel, path: str, output: str, quarantine: str) -> DataFrame:
    """Score every line of a CSV file or folder; write the alerts as headed CSV and return them.

    Lines without a finite number in each of the model's features go to the ``quarantine`` table as lists of fields.
    Lines have no id, so equal ones each give an alert.
    """
    features = [*model.features, *(c for c in ("Time", "Amount") if c not in model.features)]
    lines = read_csv_files(spark, path, features)
    typed = lines.select("fields", *[parse_number(F.col(f)).alias(f) for f in features])
    usable = F.forall(F.array(*features), is_finite)
    typed.filter(~usable).select("fields").write.mode("overwrite").parquet(quarantine)
    probability = LinearRiskModel.probability_of(model.margin_col())
    alerts = typed.filter(usable).filter(probability > F.lit(float(model.threshold)))
    alerts = alerts.select("Time", "Amount", F.lit(1.0).alias("Prediction"))
    alerts.write.mode("overwrite").option("header", True).csv(output)
    return spark.read.schema("Time double, Amount double, Prediction double").option("header", True).csv(output)


def retrain_and_promote(spark: SparkSession, saved: Sequence[LinearRiskModel], path: str, registry: str, quarantine: str,
                        seed: int = 42) -> DataFrame:
    """Train on a labelled CSV file, compare with the saved models on the same held-out rows, and promote the best.

    One row per saved model and one for the new one (model_id null). The highest AUC wins; ties go to saved models,
    the lowest id first. Without both classes among the held-out rows nothing is promoted. Invalid and unlabelled
    rows go to the ``quarantine`` table.
    """
    lines = read_csv_files(spark, path, [ID_COL, *FEATURES, LABEL])
    typed = cast_label(lines).select(
        F.col(ID_COL).try_cast("long").alias(ID_COL), *[parse_number(F.col(f)).alias(f) for f in FEATURES], LABEL)
    quarantine_rows(typed).write.mode("overwrite").parquet(quarantine)
    rows = splits.split_random(labelled_transactions(typed), seed, 0.2).persist()
    train = splits.hash_folds(rows.filter(~F.col("is_test")).drop("is_test"), 3, seed)
    test = rows.filter("is_test").persist()

    new_id = min([0, *(m.model_id for m in saved)]) - 1
    trained = replace(tune_elasticnet_auc(spark, train).model, model_id=new_id, name="retrained")
    models = [*sorted(saved, key=lambda m: m.model_id), trained]
    scored = score_with_models(test, models, keep=[LABEL])
    aucs = {r["model_id"]: r["auc"] for r in exact_auc(scored, "margin", LABEL, ["model_id"]).collect()}
    sizes = test.agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1.0).alias("pos")).first()
    rows.unpersist()
    test.unpersist()

    ranked = [m for m in models if aucs.get(m.model_id) is not None]
    best = max(ranked, key=lambda m: aucs[m.model_id], default=None)  # the first of equal ones
    if best is not None:
        promote(spark, best, registry)
    table = [(None if m is trained else m.model_id, sizes["n"], sizes["pos"], aucs.get(m.model_id), m is best) for m in models]
    return spark.createDataFrame(table, "model_id long, n_test long, n_pos long, auc double, promoted boolean")
