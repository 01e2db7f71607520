"""Training jobs: splits, folds, resampling, fits, tuning and the two end-to-end recipes.

Recipe 1 (``std_uncentred``): hold out about 20% by a seeded per-row draw, fit
the uncentred sample-sd scaler on the training side only, tune elastic-net
logistic regression over regParam x elasticNetParam by 3-fold exact AUC,
refit, save scaler and weights as one model, report holdout AUC.

Recipe 2 (``zscore``): exact 20% test split, SMOTE on training rows only,
z-scoring fitted on the resampled rows, L2 logistic regression tuned over
C x max_iter by stratified 5-fold accuracy with resampling inside each fold,
refit, save, report holdout AUC. Test and validation rows are never resampled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.stored import discard, stored
from txnguard.operators import splits
from txnguard.operators.cleaning import labelled_transactions, quarantine_rows
from txnguard.operators.logreg import fit_elasticnet, fit_l2_inverse
from txnguard.operators.metrics import confusion_counts, exact_auc
from txnguard.operators.persistence import save_model
from txnguard.operators.ranking import feature_importance
from txnguard.operators.scoring import LinearRiskModel
from txnguard.operators.smote import smote_approx as _smote_approx
from txnguard.operators.smote import smote_exact
from txnguard.operators.tuning import tune_elasticnet_auc, tune_l2_accuracy
from txnguard.schema import FEATURES, ID_COL, LABEL
from txnguard.session import work_path
from txnguard.sources import tables


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_transactions(tables.card_txns(spark, data_dir)).select(ID_COL, *FEATURES, LABEL).persist()


def _labelled_keys(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Id and named columns of the labelled rows, without the features: all that splits and folds look at."""
    return labelled_transactions(tables.card_txns(spark, data_dir)).select(ID_COL, *columns)


def split_random(spark: SparkSession, data_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """About 80/20 split of labelled rows by a seeded draw on txn_id."""
    return splits.split_random(_labelled_keys(spark, data_dir), seed, test_fraction).select(ID_COL, "is_test")


def split_exact(spark: SparkSession, data_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Exactly ceil(0.2 n) test rows, chosen by seeded hash of txn_id."""
    return splits.split_exact(_labelled_keys(spark, data_dir), seed, test_fraction).select(ID_COL, "is_test")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fold per labelled row: contiguous near-equal blocks in (Time, txn_id) order within each class."""
    return splits.stratified_folds(_labelled_keys(spark, data_dir, LABEL, "Time"), k).select(ID_COL, LABEL, "fold")


def _smote_output(df: DataFrame) -> DataFrame:
    return df.select(ID_COL, "synthetic", *FEATURES, LABEL)


def smote(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled rows plus synthetic fraud rows until the classes are equal (exact neighbours)."""
    return _smote_output(smote_exact(spark, labelled(spark, data_dir), k=k, seed=seed))


def smote_approx(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """As smote, with approximate neighbours from random projections, for very large minority classes."""
    return _smote_output(_smote_approx(spark, labelled(spark, data_dir), k=k, seed=seed))


def _model_table(spark: SparkSession, model: LinearRiskModel, centred: bool) -> DataFrame:
    rows = []
    for j, f in enumerate(model.features):
        row = [f, j + 1]
        if centred:
            row.append(float(model.centers[j]))
        row += [float(model.scales[j]), float(model.weights[j]), float(model.intercept)]
        rows.append(tuple(row))
    schema = "feature string, position int, " + ("center double, " if centred else "") + \
             "scale double, weight double, intercept double"
    return spark.createDataFrame(rows, schema)


def logreg_elasticnet_fit(spark: SparkSession, data_dir: str, reg_param: float = 0.01,
                          elastic_net_param: float = 0.0) -> DataFrame:
    """Elastic-net fit on all labelled rows, features divided by their sample sd."""
    model = fit_elasticnet(labelled(spark, data_dir), reg_param, elastic_net_param, max_iter=1000, tol=1e-10)
    return _model_table(spark, model, centred=False)


def logreg_l2_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 fit with inverse strength C on all labelled rows, z-scored features."""
    model = fit_l2_inverse(labelled(spark, data_dir), c, max_iter=1000, tol=1e-10)
    return _model_table(spark, model, centred=True)


def _recipe1_split(spark: SparkSession, data_dir: str, seed: int = 42):
    rows = splits.split_random(labelled(spark, data_dir), seed, 0.2).persist()
    train = splits.hash_folds(rows.filter(~F.col("is_test")), 3, seed).persist()
    test = rows.filter(F.col("is_test")).persist()
    return train, test


def tune_auc(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every (regParam, elasticNetParam) candidate with its mean 3-fold exact AUC; the best is refitted."""
    train, _ = _recipe1_split(spark, data_dir, seed)
    return tune_elasticnet_auc(spark, train).table


def _holdout(scored_test: DataFrame) -> dict:
    auc = exact_auc(scored_test, "margin", LABEL).first()
    cells = {(r["actual"], r["predicted"]): int(r["n"])
             for r in confusion_counts(scored_test, LABEL, "prediction").collect()}
    return {
        "auc": auc["auc"],
        "tp": cells.get((1.0, 1.0), 0), "fp": cells.get((0.0, 1.0), 0),
        "fn": cells.get((1.0, 0.0), 0), "tn": cells.get((0.0, 0.0), 0),
    }


@dataclass
class Trained:
    model: LinearRiskModel
    holdout: dict
    n_test: int
    path: str


def quarantine_history(spark: SparkSession, data_dir: str) -> None:
    """Write the rows that training leaves out, with the reason for each."""
    invalid = quarantine_rows(tables.card_txns(spark, data_dir))
    invalid.write.mode("overwrite").parquet(work_path(spark, "quarantine", "training"))


def train_recipe1(spark: SparkSession, data_dir: str, seed: int = 42, save_to: str | None = None) -> Trained:
    train, test = _recipe1_split(spark, data_dir, seed)
    quarantine_history(spark, data_dir)
    result = tune_elasticnet_auc(spark, train)
    model = LinearRiskModel(**{**result.model.__dict__, "model_id": 101, "name": "trained_elasticnet"})
    scored = model.score(test)
    hold = _holdout(scored)
    path = save_to or work_path(spark, "models", "trained_elasticnet")
    save_model(spark, model, path)
    return Trained(model, hold, test.count(), path)


def train_auc_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Recipe 1 end to end: per-feature scale and weight of the saved model with its tuning and holdout AUC."""
    t = train_recipe1(spark, data_dir, seed)
    p = t.model.params
    rows = [(f, j + 1, float(t.model.scales[j]), float(t.model.weights[j]), float(t.model.intercept),
             float(p["reg_param"]), float(p["elastic_net_param"]), t.holdout["auc"])
            for j, f in enumerate(t.model.features)]
    return spark.createDataFrame(rows, "feature string, position int, scale double, weight double, intercept double, "
                                       "reg_param double, elastic_net_param double, holdout_auc double")


def holdout_metrics(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Recipe 1's held-out rows: count, exact AUC and the four confusion counts."""
    t = train_recipe1(spark, data_dir, seed)
    h = t.holdout
    return spark.createDataFrame([(t.n_test, h["auc"], h["tp"], h["fp"], h["fn"], h["tn"])],
                                 "n_test bigint, auc double, tp bigint, fp bigint, fn bigint, tn bigint")


def _recipe2_split(spark: SparkSession, data_dir: str, seed: int = 42):
    """Training rows, test rows, and the stored table that both are read from."""
    rows = stored(splits.split_exact(labelled(spark, data_dir), seed, 0.2), "training-split")
    train = rows.filter(~F.col("is_test")).drop("is_test")
    test = rows.filter(F.col("is_test")).drop("is_test")
    return train, test, rows


def train_recipe2(spark: SparkSession, data_dir: str, seed: int = 42, save_to: str | None = None):
    train, test, rows = _recipe2_split(spark, data_dir, seed)
    quarantine_history(spark, data_dir)
    folded = splits.stratified_folds(train, 5)
    result = tune_l2_accuracy(spark, folded, seed=seed)
    model = LinearRiskModel(**{**result.model.__dict__, "model_id": 102, "name": "trained_l2_smote"})
    hold = _holdout(model.score(test))
    path = save_to or work_path(spark, "models", "trained_l2_smote")
    save_model(spark, model, path)
    trained = Trained(model, hold, test.count(), path)
    discard(rows)
    return trained, result


def train_smote_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Recipe 2 end to end: per-feature centre, scale and weight with the chosen C, max_iter and holdout AUC."""
    t, result = train_recipe2(spark, data_dir, seed)
    c, iters = result.best
    rows = [(f, j + 1, float(t.model.centers[j]), float(t.model.scales[j]), float(t.model.weights[j]),
             float(t.model.intercept), float(c), int(iters), t.holdout["auc"])
            for j, f in enumerate(t.model.features)]
    return spark.createDataFrame(rows, "feature string, position int, center double, scale double, weight double, "
                                       "intercept double, c double, max_iter int, holdout_auc double")


def holdout_metrics_smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Recipe 2's exact test set: count, exact AUC and the four confusion counts."""
    t, _ = train_recipe2(spark, data_dir, seed)
    h = t.holdout
    return spark.createDataFrame([(t.n_test, h["auc"], h["tp"], h["fp"], h["fn"], h["tn"])],
                                 "n_test bigint, auc double, tp bigint, fp bigint, fn bigint, tn bigint")


def tune_stratified(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every (C, max_iter) candidate with its mean stratified 5-fold accuracy; the best is refitted."""
    folded = splits.stratified_folds(labelled(spark, data_dir), 5)
    return tune_l2_accuracy(spark, folded, seed=seed).table


def trained_feature_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """|weight| per z-scored feature of the recipe-2 model, ranked; exported as a headed CSV."""
    t, _ = train_recipe2(spark, data_dir, seed)
    ranked = feature_importance(spark, t.model)
    ranked.orderBy("rank").select("Feature", "Importance").coalesce(1).write.mode("overwrite").option(
        "header", True).csv(work_path(spark, "exports", "feature_importance_trained.csv"))
    return ranked

