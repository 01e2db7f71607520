"""Jobs over the labelled transaction history: cleaning, features, scalers, ordering, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.functions.jsoncodec import encode_row
from txnguard.operators import cleaning, features as feat
from txnguard.operators.ranking import sort_by_amount as _sort_by_amount
from txnguard.schema import FEATURES, ID_COL, LABEL
from txnguard.session import work_path
from txnguard.sources import tables
from txnguard.functions.sqltext import FEATURE_LIST, VALID_CTE, feature_positions_cte, is_nan, q


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per txn_id with all stored columns; redelivered copies collapse."""
    return cleaning.dedupe_transactions(tables.card_txns(spark, data_dir))


def txn_validation(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Verdict per txn_id (copies, first invalid reason); invalid rows go to the quarantine table."""
    txns = tables.card_txns(spark, data_dir)
    if quarantine:
        cleaning.quarantine_rows(txns).write.mode("overwrite").parquet(work_path(spark, "quarantine", "card_txns"))
    return cleaning.txn_validation(txns)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 model features of every stored row, in model order."""
    return feat.select_features(tables.card_txns(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id and the feature array of every distinct valid transaction."""
    return feat.assemble_features(cleaning.valid_transactions(tables.card_txns(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per label value, with each class's share of the labelled ones."""
    valid = cleaning.valid_transactions(tables.card_txns(spark, data_dir))
    counts = valid.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    base = spark.createDataFrame([(0.0,), (1.0,)], f"{LABEL} double")
    full = base.join(counts, on=LABEL, how="full_outer").select(LABEL, F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    # The counts table has one row per label value, so a window over all of it is small.
    labelled = F.sum(F.when(F.col(LABEL).isin(0.0, 1.0), F.col("n")).otherwise(0)).over(Window.partitionBy())
    return full.select(
        LABEL, "n",
        F.when(F.col(LABEL).isin(0.0, 1.0) & (labelled > 0), F.col("n") / labelled).alias("share"),
    )


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample/population sd, min and max per feature over distinct valid rows."""
    return feat.feature_stats(cleaning.valid_transactions(tables.card_txns(spark, data_dir)))


def _scaler_rows(spark: SparkSession, scaler: feat.FeatureScaler, name: str) -> DataFrame:
    frame = scaler.frame(spark)
    frame.coalesce(1).write.mode("overwrite").parquet(work_path(spark, "scalers", name))
    return frame


def scale_std_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred scaler of the elastic-net recipe: sample sd per feature; saved with the model folder."""
    scaler = feat.fit_std_scaler(cleaning.valid_transactions(tables.card_txns(spark, data_dir)))
    return _scaler_rows(spark, scaler, "std_uncentred")


def scale_std_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid transaction's features divided by the sample sd (0 for constant features)."""
    valid = cleaning.valid_transactions(tables.card_txns(spark, data_dir)).persist()
    return feat.fit_std_scaler(valid).transform(valid)


def scale_zscore_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centring scaler of the resampling recipe: mean and population sd per feature."""
    scaler = feat.fit_zscore_scaler(cleaning.valid_transactions(tables.card_txns(spark, data_dir)))
    return _scaler_rows(spark, scaler, "zscore")


def scale_zscore_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid transaction's features centred and divided by the population sd."""
    valid = cleaning.valid_transactions(tables.card_txns(spark, data_dir)).persist()
    return feat.fit_zscore_scaler(valid).transform(valid)


def sort_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its position by Amount, largest first (NaN first, nulls last), then txn_id."""
    return _sort_by_amount(tables.card_txns(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row as JSON text of all its columns (nulls omitted, bare NaN)."""
    txns = tables.card_txns(spark, data_dir)
    return txns.select(ID_COL, encode_row(txns.columns).alias("value"))


def publish_transactions(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                         bootstrap_servers: str | None = None, topic: str = "card-payments") -> DataFrame:
    """Publish every stored row as one unkeyed JSON message, in bulk.

    With ``bootstrap_servers`` the rows go to a Kafka topic; otherwise to a topic
    folder (Parquet with the topic's key/value columns) that the stream scorer
    reads. Returns txn_id and the published text.
    """
    from txnguard.streaming.topics import publish

    txns = tables.card_txns(spark, data_dir)
    messages = txns.select(F.col(ID_COL), encode_row(txns.columns).alias("value"))
    target = topic_dir or work_path(spark, "topics", topic)
    publish(spark, messages.select("value"), folder=target, bootstrap_servers=bootstrap_servers, topic=topic)
    if bootstrap_servers:
        return messages
    published = spark.read.parquet(target)
    text = F.col("value").cast("string")
    return published.select(F.from_json(text, f"{ID_COL} long")[ID_COL].alias(ID_COL), text.alias("value"))


FEATURE_COLUMNS = FEATURES


# ---- reference SQL (DuckDB) stating what the jobs above return --------------------------------

DEDUPE_TRANSACTIONS_SQL = """
SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) = 1
"""

_ANY_NULL = " OR ".join(f"{q(f)} IS NULL" for f in FEATURES)
_ANY_NAN = " OR ".join(is_nan(q(f)) for f in FEATURES)

TXN_VALIDATION_SQL = f"""
SELECT txn_id, count(*) AS copies,
       any_value(CASE WHEN {_ANY_NULL} THEN 'null_feature'
                      WHEN {_ANY_NAN} THEN 'nan_feature'
                      WHEN "Class" IS NULL THEN 'no_label'
                      WHEN "Class" NOT IN (0, 1) THEN 'bad_label' END) AS reason
FROM card_txns GROUP BY txn_id
"""

SELECT_FEATURES_SQL = f"SELECT {FEATURE_LIST} FROM card_txns"

ASSEMBLE_FEATURES_SQL = f"""
WITH {VALID_CTE}
SELECT txn_id, [{FEATURE_LIST}]::DOUBLE[] AS features FROM valid
"""

CLASS_BALANCE_SQL = f"""
WITH {VALID_CTE},
counts AS (SELECT "Class", count(*) AS n FROM valid GROUP BY "Class"),
base AS (SELECT * FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) t("Class")),
full_counts AS (
  SELECT coalesce(c."Class", b."Class") AS "Class", coalesce(c.n, 0) AS n
  FROM counts c FULL OUTER JOIN base b ON c."Class" = b."Class"
),
tot AS (SELECT sum(CASE WHEN "Class" IN (0, 1) THEN n ELSE 0 END) AS labelled FROM full_counts)
SELECT "Class", n::BIGINT AS n,
       CASE WHEN "Class" IN (0, 1) AND labelled > 0 THEN n / labelled END AS share
FROM full_counts, tot
"""

_STATS_CTE = f"""{VALID_CTE},
{feature_positions_cte()},
long_rows AS (UNPIVOT (SELECT {FEATURE_LIST} FROM valid) ON {FEATURE_LIST} INTO NAME feature VALUE x),
stats AS (
  SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev_samp, stddev_pop(x) AS stddev_pop,
         min(x) AS min_value, max(x) AS max_value
  FROM long_rows GROUP BY feature
)"""

FEATURE_STATS_SQL = f"""
WITH {_STATS_CTE}
SELECT s.feature, p.position::INTEGER AS position, s.n::BIGINT AS n, s.mean, s.stddev_samp, s.stddev_pop,
       s.min_value, s.max_value
FROM stats s JOIN positions p USING (feature)
"""

SCALE_STD_FIT_SQL = f"""
WITH {_STATS_CTE}
SELECT s.feature, p.position::INTEGER AS position, 0.0::DOUBLE AS center, coalesce(s.stddev_samp, 0.0) AS scale
FROM stats s JOIN positions p USING (feature)
"""

SCALE_ZSCORE_FIT_SQL = f"""
WITH {_STATS_CTE}
SELECT s.feature, p.position::INTEGER AS position, s.mean AS center,
       CASE WHEN s.stddev_pop = 0 THEN 1.0::DOUBLE ELSE s.stddev_pop END AS scale
FROM stats s JOIN positions p USING (feature)
"""


def _scaled_sql(center: str, scale: str) -> str:
    cols = ", ".join(
        f"CASE WHEN {scale.format(f=f)} = 0 THEN 0.0 ELSE ({q(f)} - {center.format(f=f)}) / {scale.format(f=f)} END"
        for f in FEATURES
    )
    return cols


_STD_AGGS = ", ".join(f"coalesce(stddev_samp({q(f)}), 0.0) AS {q('s_' + f)}" for f in FEATURES)
_Z_AGGS = ", ".join(
    f"avg({q(f)}) AS {q('m_' + f)}, CASE WHEN stddev_pop({q(f)}) = 0 THEN 1.0 ELSE stddev_pop({q(f)}) END AS {q('s_' + f)}"
    for f in FEATURES
)

SCALE_STD_APPLY_SQL = f"""
WITH {VALID_CTE}, st AS (SELECT {_STD_AGGS} FROM valid)
SELECT txn_id, [{_scaled_sql('0.0', 'st."s_{f}"')}]::DOUBLE[] AS scaled FROM valid, st
"""

SCALE_ZSCORE_APPLY_SQL = f"""
WITH {VALID_CTE}, st AS (SELECT {_Z_AGGS} FROM valid)
SELECT txn_id, [{_scaled_sql('st."m_{f}"', 'st."s_{f}"')}]::DOUBLE[] AS scaled FROM valid, st
"""

SORT_BY_AMOUNT_SQL = """
SELECT row_number() OVER (ORDER BY "Amount" DESC NULLS LAST, txn_id ASC)::BIGINT AS position, *
FROM card_txns
"""
