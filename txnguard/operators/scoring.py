"""Linear risk models and the scoring expression shared by batch and stream jobs.

A model is its feature names (in vector order), per-feature centre, scale and
weight, an intercept and a probability threshold. Both training recipes end in
this form, and so do the fixed models of the ``score_models`` / ``model_terms``
tables. Scoring folds the scaler into the weights' expression:

    margin      = intercept + sum(weight_j * z_j),  z_j = (x_j - center_j) / scale_j, 0 when scale_j = 0
    probability = 1 / (1 + exp(-margin))
    prediction  = 1.0 when probability > threshold, else 0.0

It is one projection of built-in expressions: no UDF, no shuffle, inside
whole-stage codegen, and identical for a table, an upload or a micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.schema import FEATURES

# Most models one scoring pass evaluates together; larger model tables are scored in chunks.
MAX_MODELS_PER_PASS = 64
# Most parameter rows (models x features) built into models on the driver.
MAX_TERM_ROWS = 1_000_000


@dataclass(frozen=True)
class LinearRiskModel:
    features: tuple[str, ...]
    weights: tuple[float, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]
    intercept: float
    threshold: float = 0.5
    model_id: int = 1
    name: str = "model"
    recipe: str = "std_uncentred"
    params: dict = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        n = len(self.features)
        if not (len(self.weights) == len(self.centers) == len(self.scales) == n):
            raise ValueError("features, weights, centers and scales must have the same length")
        if len(set(self.features)) != n:
            raise ValueError("feature names must be unique")

    # ---- expressions -------------------------------------------------
    def contribution_sql(self, j: int) -> str:
        """weight * z of one feature; the text of a double reads back as the same double."""
        weight, center, scale = (f"double('{float(v)!r}')" for v in (self.weights[j], self.centers[j], self.scales[j]))
        return f"{weight} * ((`{self.features[j]}` - {center}) / {scale})" if self.scales[j] else "double('0')"

    def margin_col(self) -> Column:
        """intercept + sum(weight * z), summed in feature order."""
        terms = [self.contribution_sql(j) for j in range(len(self.features)) if self.scales[j]]
        return F.expr(" + ".join([f"double('{float(self.intercept)!r}')", *terms]))

    @staticmethod
    def probability_of(margin: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def prediction_of(self, probability: Column) -> Column:
        return F.when(probability > F.lit(float(self.threshold)), F.lit(1.0)).otherwise(F.lit(0.0))

    def check_columns(self, df: DataFrame) -> None:
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise ValueError(f"input lacks model feature columns: {', '.join(missing)}")

    def score(self, df: DataFrame, margin: str = "margin", probability: str = "probability",
              prediction: str = "prediction") -> DataFrame:
        """Append margin, probability and prediction columns."""
        self.check_columns(df)
        out = df.withColumn(margin, self.margin_col())
        out = out.withColumn(probability, self.probability_of(F.col(margin)))
        return out.withColumn(prediction, self.prediction_of(F.col(probability)))

    def with_threshold(self, threshold: float) -> "LinearRiskModel":
        return replace(self, threshold=float(threshold))

    # ---- tables ------------------------------------------------------
    def terms_rows(self) -> list[tuple]:
        return [
            (int(self.model_id), j + 1, self.features[j], float(self.weights[j]), float(self.centers[j]), float(self.scales[j]))
            for j in range(len(self.features))
        ]

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms_rows(), TERMS_SCHEMA)

    def importance(self) -> list[tuple[str, float]]:
        return [(f, abs(float(w))) for f, w in zip(self.features, self.weights)]


TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("recipe", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def models_from_tables(score_models: DataFrame, model_terms: DataFrame,
                       model_ids: Iterable[int] | None = None) -> list[LinearRiskModel]:
    """Build models from the parameter tables.

    These are small parameter tables (one row per model and term), so they are
    collected to the driver; at most MAX_TERM_ROWS rows are fetched.
    """
    models = score_models.select("model_id", "model_name", "recipe", "intercept", "threshold")
    terms = model_terms.select("model_id", "position", "feature", "weight", "center", "scale").dropDuplicates(
        ["model_id", "position"]
    )
    if model_ids is not None:
        ids = [int(i) for i in model_ids]
        models = models.filter(F.col("model_id").isin(ids))
        terms = terms.filter(F.col("model_id").isin(ids))
    fetched = terms.limit(MAX_TERM_ROWS + 1).collect()
    if len(fetched) > MAX_TERM_ROWS:
        raise ValueError(f"model_terms holds more than {MAX_TERM_ROWS} rows; too many to build models on the driver")
    by_model: dict[int, list] = {}
    for r in fetched:
        by_model.setdefault(int(r["model_id"]), []).append(r)
    out = []
    for m in sorted(models.collect(), key=lambda r: int(r["model_id"])):
        rows = sorted(by_model.get(int(m["model_id"]), []), key=lambda r: int(r["position"]))
        if not rows:
            raise ValueError(f"model {m['model_id']} has no terms")
        out.append(
            LinearRiskModel(
                features=tuple(r["feature"] for r in rows),
                weights=tuple(float(r["weight"]) for r in rows),
                centers=tuple(float(r["center"]) for r in rows),
                scales=tuple(float(r["scale"]) for r in rows),
                intercept=float(m["intercept"]),
                threshold=float(m["threshold"]),
                model_id=int(m["model_id"]),
                name=str(m["model_name"]),
                recipe=str(m["recipe"]),
            )
        )
    if model_ids is not None and not out:
        raise ValueError(f"no model with id in {list(model_ids)}")
    return out


def model_from_tables(score_models: DataFrame, model_terms: DataFrame, model_id: int = 1) -> LinearRiskModel:
    return models_from_tables(score_models, model_terms, [model_id])[0]


def score_with_models(df: DataFrame, models: Sequence[LinearRiskModel], keep: Sequence[str],
                      distinct: str | None = None) -> DataFrame:
    """Score every row with every model in one scan.

    With ``distinct``, rows that share this id are copies and count once. Copies score
    alike, so they are dropped after scoring: the shuffle carries the margins, not the features.

    Each row carries an array of (model_id, margin) structs, exploded into one
    row per model; the scan is shared and no join with the model table is
    needed. Output: keep columns, model_id, margin, probability, prediction.
    """
    if not models:
        raise ValueError("no models to score with")
    parts = []
    for start in range(0, len(models), MAX_MODELS_PER_PASS):
        chunk = models[start:start + MAX_MODELS_PER_PASS]
        for m in chunk:
            m.check_columns(df)
        margins = [f"_margin_{i}" for i in range(len(chunk))]
        ids = [distinct] if distinct and distinct not in keep else []
        narrow = df.select(*keep, *ids, *[m.margin_col().alias(name) for m, name in zip(chunk, margins)])
        if distinct:
            narrow = narrow.dropDuplicates([distinct])
        scored = narrow.select(
            *keep,
            F.explode(
                F.array(*[F.struct(F.lit(int(m.model_id)).alias("model_id"), F.col(name).alias("margin"),
                                   F.lit(float(m.threshold)).alias("threshold")) for m, name in zip(chunk, margins)])
            ).alias("_m"),
        ).select(*keep, "_m.model_id", "_m.margin", "_m.threshold")
        prob = LinearRiskModel.probability_of(F.col("margin"))
        scored = scored.withColumn("probability", prob).withColumn(
            "prediction", F.when(F.col("probability") > F.col("threshold"), 1.0).otherwise(0.0)
        ).drop("threshold")
        parts.append(scored)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def default_features() -> tuple[str, ...]:
    return tuple(FEATURES)
