"""Watching a saved model: how well it ranks each merchant's traffic, how far the data has moved, why it alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.sqltext import FEATURE_LIST, VALID_CTE, feature_positions_cte, margins_cte
from txnguard.functions.validity import label_valid
from txnguard.operators.cleaning import valid_rows, valid_transactions
from txnguard.operators.metrics import exact_auc
from txnguard.operators.ordering import running_totals
from txnguard.operators.scoring import LinearRiskModel
from txnguard.plans.scoring_jobs import load_fixed_model
from txnguard.schema import FEATURES, ID_COL, LABEL, MERCHANT_COL
from txnguard.sources import tables
from txnguard.streaming.decode import classify_messages
from txnguard.streaming.jobs import valid_messages_cte


def merchant_risk(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Transactions, alerts and exact AUC of a model for each merchant, unknown merchants (null) as one.

    Ranking runs inside ranges of the margin, so one merchant's rows are spread over many tasks.
    """
    model = load_fixed_model(spark, data_dir, model_id)
    margins = valid_rows(tables.card_txns(spark, data_dir)).select(ID_COL, MERCHANT_COL, LABEL, model.margin_col().alias("margin"))
    margins = margins.dropDuplicates([ID_COL]).persist()
    alert = LinearRiskModel.probability_of(F.col("margin")) > F.lit(float(model.threshold))
    counts = margins.groupBy(MERCHANT_COL).agg(
        F.count("*").alias("transactions"), F.count_if(alert).alias("alerts"),
        F.count_if(F.col(LABEL) == 1.0).alias("n_pos"), F.count_if(F.col(LABEL) == 0.0).alias("n_neg"))
    aucs = exact_auc(margins.filter(label_valid()), "margin", LABEL, [MERCHANT_COL]).select(F.col(MERCHANT_COL).alias("_m"), "auc")
    return counts.join(aucs, F.col(MERCHANT_COL).eqNullSafe(F.col("_m")), "left").select(
        MERCHANT_COL, "transactions", "alerts", (F.col("alerts") / F.col("transactions")).alias("alert_rate"), "n_pos", "n_neg", "auc")


def distribution_distance(history: DataFrame, live: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of every feature, exact, with each side's count and mean.

    Equal values are counted first; all features are then ranked in one pass. One row for each feature in any case;
    the distance is null where a side is empty.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        listed = F.array(*[F.struct(F.lit(j + 1).alias("position"), F.col(f).alias("value")) for j, f in enumerate(features)])
        return rows.select(F.inline(listed)).select("position", "value", *[F.lit(int(s == side)).alias(s) for s in ("h", "l")])

    counts = values(history, "h").unionByName(values(live, "l")).groupBy("position", "value").agg(
        F.sum("h").alias("h"), F.sum("l").alias("l"))
    ranked = running_totals(counts, ["value"], ["h", "l"], ["position"]).persist()
    totals = ranked.groupBy("position").agg(
        F.sum("h").alias("n_history"), F.sum("l").alias("n_live"),
        F.try_divide(F.sum(F.when(F.col("h") > 0, F.col("value") * F.col("h"))), F.sum("h")).alias("mean_history"),
        F.try_divide(F.sum(F.when(F.col("l") > 0, F.col("value") * F.col("l"))), F.sum("l")).alias("mean_live"))
    share = F.try_divide("cum_h", "n_history") - F.try_divide("cum_l", "n_live")
    distances = ranked.join(totals, "position").groupBy("position").agg(F.max(F.abs(share)).alias("ks"))
    names = history.sparkSession.createDataFrame([(f, j + 1) for j, f in enumerate(features)], "feature string, position int")
    return names.join(totals, "position", "left").join(distances, "position", "left").select(
        "feature", "position", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_history", "n_live")], "mean_history", "mean_live", "ks")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the topic's valid messages have moved from the valid history, feature by feature."""
    decoded = classify_messages(tables.txn_messages(spark, data_dir)).select("valid", *FEATURES).persist()
    return distribution_distance(valid_transactions(tables.card_txns(spark, data_dir)), decoded.filter("valid"))


def alert_reasons(spark: SparkSession, data_dir: str, model_id: int = 1, k: int = 3) -> DataFrame:
    """The k features that pushed each alert's score up most, ranked inside the row."""
    model = load_fixed_model(spark, data_dir, model_id)
    flagged = valid_rows(tables.card_txns(spark, data_dir)).filter(
        LinearRiskModel.probability_of(model.margin_col()) > F.lit(float(model.threshold)))
    terms = ", ".join(
        f"struct(-({model.contribution_sql(j)}) AS falling, {j} AS position, '{f}' AS feature, `{f}` AS value, "
        f"{model.contribution_sql(j)} AS contribution)" for j, f in enumerate(model.features))
    ranked = flagged.selectExpr(ID_COL, f"slice(sort_array(array({terms})), 1, {int(k)}) AS terms").dropDuplicates([ID_COL])
    return ranked.select(ID_COL, F.posexplode("terms").alias("place", "term")).select(
        ID_COL, (F.col("place") + 1).alias("reason"), "term.feature", "term.value", "term.contribution")


# ---- reference SQL (DuckDB) stating what the jobs above return --------------------------------

MERCHANT_RISK_SQL = f"""
WITH {VALID_CTE}, {margins_cte('valid')},
rows AS (SELECT v.merchant_id, v."Class" AS label, s.margin, s.prediction
         FROM scored s JOIN valid v USING (txn_id) WHERE s.model_id = 1),
pairs AS (SELECT p.merchant_id, avg(CASE WHEN p.margin > n.margin THEN 1.0 WHEN p.margin = n.margin THEN 0.5 ELSE 0.0 END) AS auc
          FROM rows p JOIN rows n ON p.merchant_id IS NOT DISTINCT FROM n.merchant_id
          WHERE p.label = 1 AND n.label = 0 GROUP BY p.merchant_id),
counts AS (SELECT merchant_id, count(*) AS transactions, count(*) FILTER (prediction = 1) AS alerts,
                  count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg
           FROM rows GROUP BY merchant_id)
SELECT c.merchant_id, transactions, alerts, alerts / transactions AS alert_rate, n_pos, n_neg, auc
FROM counts c LEFT JOIN pairs p ON c.merchant_id IS NOT DISTINCT FROM p.merchant_id
"""

FEATURE_DRIFT_SQL = f"""
WITH {VALID_CTE}, {valid_messages_cte('live')}, {feature_positions_cte()},
long_rows AS (
  UNPIVOT (SELECT 1 AS h, 0 AS l, {FEATURE_LIST} FROM valid UNION ALL SELECT 0, 1, {FEATURE_LIST} FROM live)
  ON {FEATURE_LIST} INTO NAME feature VALUE x),
totals AS (SELECT feature, sum(h)::BIGINT AS n_history, sum(l)::BIGINT AS n_live,
                  avg(x) FILTER (h = 1) AS mean_history, avg(x) FILTER (l = 1) AS mean_live FROM long_rows GROUP BY feature),
ranked AS (SELECT DISTINCT feature, x, sum(h) OVER w AS h, sum(l) OVER w AS l FROM long_rows
           WINDOW w AS (PARTITION BY feature ORDER BY x)),
distances AS (SELECT feature, max(abs(h / n_history - l / n_live)) AS ks FROM ranked JOIN totals USING (feature) GROUP BY feature)
SELECT feature, position, n_history, n_live, mean_history, mean_live, ks
FROM positions JOIN totals USING (feature) JOIN distances USING (feature)
"""

ALERT_REASONS_SQL = f"""
WITH {VALID_CTE}, {margins_cte('valid')},
parts AS (SELECT l.txn_id, t.feature, t.position, l.x AS value,
                 t.weight * CASE WHEN t.scale = 0 THEN 0 ELSE (l.x - t.center) / t.scale END AS contribution
          FROM long_rows l JOIN terms t ON t.feature = l.feature JOIN scored s ON s.txn_id = l.txn_id AND s.model_id = t.model_id
          WHERE t.model_id = 1 AND s.prediction = 1),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY txn_id ORDER BY contribution DESC, position))::INTEGER AS reason FROM parts)
SELECT txn_id, reason, feature, value, contribution FROM ranked WHERE reason <= 3
"""
