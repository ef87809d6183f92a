"""Scoring new batches of scan rows with saved state that was fitted on train.

``fit_state`` learns everything once and ``ScoringState.save`` keeps it as a folder of
four small tables. Later sessions load the folder and score batches without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import clean as C
from sortline.operators import features as FT
from sortline.operators import network as N
from sortline.operators import pca as P
from sortline.plans.prep import prepared_rows
from sortline.schema import FEATURES
from sortline.session import spread, work_folder
from sortline.sources.tables import scan_rows

FEATURE_STATE = "feature string, median double, lower double, upper double, mean double, sd double"
LABEL_STATE = "code int, Class string"
NETWORK_STATE = "inputs int, classes int, threshold double, weights array<double>, running array<double>"


@dataclass
class ScoringState:
    """Fill medians, clip bounds, scaler, label codes, components and the network."""

    medians: dict[str, float | None]
    clip: FT.ClipModel
    scaler: FT.ScaleModel
    codes: FT.LabelCodes
    pca: P.PCAModel
    network: N.Network

    def feature_rows(self) -> list[tuple]:
        rows = []
        for f in FEATURES:
            known = self.medians[f] is not None
            lower, upper = self.clip.bounds[f]
            rows.append((f, self.medians[f], lower, upper, *((self.scaler.mean[f], self.scaler.sd[f]) if known else (None, None))))
        return rows

    def save(self, spark: SparkSession, store: str) -> None:
        """Write the state to a new folder; an existing one is left alone and raises."""
        network = (self.network.d, self.network.k, self.network.threshold, self.network.theta.tolist(), self.network.bn.tolist())
        tables = {
            "features": spark.createDataFrame(self.feature_rows(), FEATURE_STATE),
            "labels": spark.createDataFrame(list(enumerate(self.codes.labels)), LABEL_STATE),
            "components": self.pca.table(spark),
            "network": spark.createDataFrame([network], NETWORK_STATE),
        }
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{store}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, store: str) -> "ScoringState":
        """Read the state back; fails if any part of it is missing."""

        def part(name: str, schema: str) -> list:
            try:
                rows = spark.read.schema(schema).parquet(f"{store}/{name}").collect()
            except AnalysisException as error:
                raise FT.NotFitted(f"the saved state has no {name}") from error
            if not rows:
                raise FT.NotFitted(f"the saved state has no {name}")
            return rows

        features = {r["feature"]: r for r in part("features", FEATURE_STATE)}
        if set(features) != set(FEATURES):
            raise FT.NotFitted("the saved state lacks some features")
        labels = [r["Class"] for r in sorted(part("labels", LABEL_STATE), key=lambda r: r["code"])]
        components = sorted(part("components", P.TABLE_SCHEMA), key=lambda r: r["component"])
        network = part("network", NETWORK_STATE)[0]
        pick = lambda column, missing: {f: missing if r[column] is None else r[column] for f, r in features.items()}
        ratio = np.array([r["ratio"] for r in components])
        return cls(
            pick("median", None),
            FT.ClipModel({f: (features[f]["lower"], features[f]["upper"]) for f in FEATURES}),
            FT.ScaleModel(pick("mean", 0.0), pick("sd", 1.0), list(FEATURES)),
            FT.LabelCodes(labels),
            P.PCAModel(np.array([r["loadings"] for r in components]), np.array(components[0]["mean"]), ratio, ratio),
            N.Network(network["inputs"], network["classes"], np.array(network["weights"]), np.array(network["running"]), threshold=network["threshold"]),
        )

    def score(self, batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Probabilities, confidence and prediction of raw scan rows, with the columns to ``keep``.

        Their labels are not used.
        """
        repaired = C.row_repairs(batch.drop("Class"))
        filled = repaired.withColumns({f: F.coalesce(F.col(f), F.lit(m).cast("double")) for f, m in self.medians.items()})
        ready = self.clip.transform(filled).withColumn("features", self.scaler.array())
        scored = self.network.scores(self.pca.transform(ready))
        prediction = F.when(F.col("confidence") < self.network.threshold, F.lit(-1)).otherwise(F.col("raw_prediction"))
        return scored.select("row_id", *keep, "probability", "confidence", prediction.cast("int").alias("prediction"))


def fit_state(spark: SparkSession, folder: str) -> ScoringState:
    """Everything that scoring needs, fitted on the prepared train rows."""
    prepared = prepared_rows(spark, folder)
    train = prepared.where(F.col("split") == "train")
    medians = {r["feature"]: r["median"] for r in C.split_medians(train).collect()}
    pre = FT.Preprocessor(clip_by_split=False).fit(prepared)
    ready = pre.transform(prepared)
    pca = P.fit_pca(ready.where(F.col("split") == "train"), 10)
    rows = spread(pca.transform(ready).select("row_id", "split", "pcs", "label")).persist()
    network = N.train_network(
        rows.where(F.col("split") == "train"), rows.where(F.col("split") == "val"), len(pre.codes.labels), N.NetworkConfig(patience=12)
    )
    rows.unpersist()
    return ScoringState({f: medians.get(f) for f in FEATURES}, pre.train_clip, pre.scaler, pre.codes, pca, network)


def fitted_state_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fit all scoring state, save it, and give its per-feature part as read back."""
    store = store or work_folder(spark, "scoring-state")
    fit_state(spark, folder).save(spark, store)
    return spark.read.schema(FEATURE_STATE).parquet(f"{store}/features")


def score_new_batch(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every test row scored by saved state, low-confidence rows rejected.

    ``store`` names the state that an earlier session saved; without it, state is fitted
    on the folder's train rows and saved first.
    """
    if store is None:
        store = work_folder(spark, "scoring-state")
        fit_state(spark, folder).save(spark, store)
    batch = scan_rows(spark, folder, ["split", *FEATURES]).where(F.col("split") == "test")
    return ScoringState.load(spark, store).score(batch)
