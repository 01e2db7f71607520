"""Feature selection, packing, statistics and the two scalers.

Both scalers are fitted with one aggregation pass (map-side partial aggregates,
one row out) and applied as a projection of literals, so applying them never
joins or shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.schema import FEATURES, ID_COL, LABEL


def select_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Exactly the feature columns, in model order; the label and ids are dropped."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks feature columns: {', '.join(missing)}")
    return df.select(*features)


def split_label(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> tuple[DataFrame, DataFrame | None]:
    """Features and, when present, the label as a double (the label is optional when scoring)."""
    feats = select_features(df, features)
    lab = df.select(F.col(label).try_cast("double").alias(label)) if label in df.columns else None
    return feats, lab


def cast_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Label as double; text or other values that are not numbers become null."""
    return df.withColumn(label, F.col(label).try_cast("double"))


def features_array(features: Sequence[str] = FEATURES) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES, key: str = ID_COL,
                      out: str = "features") -> DataFrame:
    """id and an array of the features, in model order."""
    return df.select(key, features_array(features).alias(out))


def assemble_vector(df: DataFrame, features: Sequence[str] = FEATURES, out: str = "features") -> DataFrame:
    """MLlib vector column for estimators; invalid values raise, so validate first."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def feature_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """count, mean, sample and population standard deviation, min and max per feature, one pass."""
    aggs = []
    for f in features:
        c = F.col(f)
        aggs.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.count(c).alias("n"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("stddev_samp"),
                F.stddev_pop(c).alias("stddev_pop"),
                F.min(c).alias("min_value"),
                F.max(c).alias("max_value"),
            )
        )
    one = df.agg(F.array(*aggs).alias("_s"))
    return one.select(F.posexplode("_s").alias("_p", "_r")).select(
        F.col("_r.feature").alias("feature"),
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_r.n").cast("long").alias("n"),
        F.col("_r.mean").alias("mean"),
        F.col("_r.stddev_samp").alias("stddev_samp"),
        F.col("_r.stddev_pop").alias("stddev_pop"),
        F.col("_r.min_value").alias("min_value"),
        F.col("_r.max_value").alias("max_value"),
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature centre and divisor; a divisor of 0 maps the feature to 0."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]
    kind: str

    def column(self, j: int) -> Column:
        s = self.scales[j]
        if s == 0.0:
            return F.lit(0.0)
        return (F.col(self.features[j]) - F.lit(float(self.centers[j]))) / F.lit(float(s))

    def scaled_array(self) -> Column:
        return F.array(*[self.column(j) for j in range(len(self.features))])

    def transform(self, df: DataFrame, keep: Sequence[str] = (ID_COL,), out: str = "scaled") -> DataFrame:
        return df.select(*keep, self.scaled_array().alias(out))

    def transform_columns(self, df: DataFrame) -> DataFrame:
        """Replace each feature column by its scaled value."""
        return df.select(
            *[self.column(self.features.index(c)).alias(c) if c in self.features else F.col(c) for c in df.columns]
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, j + 1, float(c), float(s)) for j, (f, c, s) in enumerate(zip(self.features, self.centers, self.scales))]
        return spark.createDataFrame(rows, SCALER_SCHEMA)


SCALER_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)


def _one_row_stats(df: DataFrame, features: Sequence[str], fns) -> list:
    row = df.agg(*[fn(F.col(f)).alias(f"{i}_{k}") for i, f in enumerate(features) for k, fn in enumerate(fns)]).first()
    return [[row[f"{i}_{k}"] for k in range(len(fns))] for i in range(len(features))]


def fit_std_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> FeatureScaler:
    """Uncentred scaler: divide by the sample standard deviation (0 for a constant feature)."""
    stats = _one_row_stats(df, features, [F.stddev_samp])
    scales = tuple(float(s[0]) if s[0] is not None else 0.0 for s in stats)
    return FeatureScaler(tuple(features), tuple(0.0 for _ in features), scales, "std_uncentred")


def fit_zscore_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> FeatureScaler:
    """Centring scaler: subtract the mean, divide by the population standard deviation (1 when constant)."""
    stats = _one_row_stats(df, features, [F.avg, F.stddev_pop])
    centers = tuple(float(s[0]) if s[0] is not None else 0.0 for s in stats)
    scales = tuple(float(s[1]) if s[1] not in (None, 0.0) else 1.0 for s in stats)
    return FeatureScaler(tuple(features), centers, scales, "zscore")


def scaler_table(spark: SparkSession, scaler: FeatureScaler) -> DataFrame:
    return scaler.frame(spark)
