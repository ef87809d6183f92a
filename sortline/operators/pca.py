"""Principal components from a distributed covariance.

One aggregation pass computes the sums of products of centred features (a
d x d matrix; d is the number of features), the d x d eigenproblem is solved
on the driver, and projecting rows is a projection of dot-product columns.
No row leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortline.operators.features import NotFitted


TABLE_SCHEMA = "component int, loadings array<double>, mean array<double>, ratio double"


@dataclass
class PCAModel:
    components: np.ndarray  # k x d, unit rows, largest |entry| positive
    mean: np.ndarray  # d
    ratio: np.ndarray  # k, eigenvalue over the sum of all eigenvalues
    eigenvalues: np.ndarray  # all d, decreasing

    def project(self, features: str = "features") -> Column:
        x = F.col(features)
        cols = []
        for comp in self.components:
            terms = [(x[i] - F.lit(float(self.mean[i]))) * F.lit(float(comp[i])) for i in range(len(self.mean))]
            acc = terms[0]
            for t in terms[1:]:
                acc = acc + t
            cols.append(acc)
        return F.array(*cols)

    def transform(self, df: DataFrame, features: str = "features", output: str = "pcs") -> DataFrame:
        return df.withColumn(output, self.project(features))

    def table(self, spark) -> DataFrame:
        rows = [
            (i, [float(v) for v in comp], [float(v) for v in self.mean], float(r))
            for i, (comp, r) in enumerate(zip(self.components, self.ratio))
        ]
        return spark.createDataFrame(rows, TABLE_SCHEMA)


def _covariance(df: DataFrame, features: str, d: int) -> tuple[np.ndarray, np.ndarray, int]:
    x = F.col(features)
    first = df.agg(F.count("*").alias("n"), *[F.avg(x[i]).alias(f"m{i}") for i in range(d)]).first()
    n = int(first["n"])
    mean = np.array([first[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    c = [x[i] - F.lit(float(mean[i])) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = df.agg(*[F.sum(c[i] * c[j]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        v = sums[f"s{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v / max(n - 1, 1)
    return cov, mean, n


def fit_pca(df: DataFrame, k: int = 10, features: str = "features") -> PCAModel | None:
    """Top-``k`` components of the sample covariance; ``k = -1`` turns PCA off."""
    if k == -1:
        return None
    d = len(df.select(features).first()[0])
    cov, mean, _ = _covariance(df, features, d)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for i in range(len(vecs)):
        j = int(np.argmax(np.abs(vecs[i])))
        if vecs[i, j] < 0:
            vecs[i] = -vecs[i]
    total = float(vals.sum())
    ratio = vals / total if total > 0 else np.zeros_like(vals)
    k = min(k, d)
    return PCAModel(vecs[:k], mean, ratio[:k], vals)


def require(model: PCAModel | None) -> PCAModel:
    if model is None:
        raise NotFitted("fit the components on train rows before projecting")
    return model
