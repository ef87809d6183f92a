"""Noise, robustness, throughput and grid-search jobs on projected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import evaluate as EV
from sortline.operators import models as M
from sortline.operators import network as N
from sortline.operators import noise as NZ
from sortline.operators.forest import Forest
from sortline.plans.pca import projected
from sortline.session import spread

MODELS = ("SVM", "RF", "ANN")

# Default settings of the three models.
DEFAULTS = {
    "SVM": {"C": 10.0, "kernel": "rbf"},
    "RF": {"n_estimators": 150, "max_depth": 12},
    "ANN": {"lr": 0.001, "dropout_prob": 0.3},
}

# Tuning grids, first parameter outermost.
GRIDS = {
    "SVM": [{"C": c, "kernel": k} for c in (0.1, 1.0, 10.0) for k in ("linear", "rbf")],
    "RF": [{"n_estimators": t, "max_depth": d} for t in (50, 100, 200) for d in (5, 10, 15, None)],
    "ANN": [{"lr": lr, "dropout_prob": p} for lr in (0.01, 0.001) for p in (0.2, 0.3)],
}


def make_model(name: str, params: dict, val: DataFrame | None = None, k: int = 7, **net_kw):
    """A fresh, unfitted model of kind ``name`` with ``params``."""
    if name == "SVM":
        return M.SVM(C=float(params["C"]), kernel=params["kernel"])
    if name == "RF":
        return Forest(trees=int(params["n_estimators"]), depth=params["max_depth"])
    if name == "ANN":
        cfg = N.NetworkConfig(lr=float(params["lr"]), dropout=float(params["dropout_prob"]), **net_kw)
        return N.NetworkModel(cfg, k, val)
    raise ValueError(f"unknown model {name!r}")


def params_text(params: dict) -> str:
    return ", ".join(f"{k}={'None' if v is None else v}" for k, v in params.items())


def _rows(spark: SparkSession, folder: str):
    rows, pre, pca = projected(spark, folder)
    rows = rows.cache()
    return rows, rows.where(F.col("split") == "train"), rows.where(F.col("split") == "val"), rows.where(F.col("split") == "test"), pre


def _noise_job(spark: SparkSession, folder: str, noise: str, intensity: float) -> DataFrame:
    _, _, _, test, _ = _rows(spark, folder)
    return NZ.apply(test, noise, intensity, seed=7).select("row_id", "noisy")


def gaussian_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Test features with N(0, 0.1^2) added to every cell (seed 7)."""
    return _noise_job(spark, folder, "gaussian", 0.1)


def salt_pepper_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Test features with impulse noise at p = 0.05 (seed 7)."""
    return _noise_job(spark, folder, "salt_pepper", 0.05)


def feature_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Test features with each cell zeroed with chance 0.1 (seed 7)."""
    return _noise_job(spark, folder, "feature_dropout", 0.1)


def robustness_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Raw test accuracy of the default forest at the fifteen test-noise settings."""
    _, train, _, test, _ = _rows(spark, folder)
    model = Forest().fit(train)
    return EV.robustness_sweep(model, test)


def train_noise_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Default forest refitted on noisy train features; clean test accuracy."""
    _, train, _, test, _ = _rows(spark, folder)
    out = EV.train_noise_sweep(lambda: Forest(), train, test.where(F.col("label").isNotNull()))
    return spark.createDataFrame(out, NOISE_ACCURACY)


NOISE_ACCURACY = "noise string, intensity double, accuracy double"


def train_noise_network(spark: SparkSession, folder: str) -> DataFrame:
    """The network refitted on noisy train features for up to 30 epochs; clean test accuracy."""
    _, train, val, test, pre = _rows(spark, folder)
    fresh = lambda: make_model("ANN", DEFAULTS["ANN"], val, len(pre.codes.labels), epochs=30, patience=5)
    return spark.createDataFrame(EV.train_noise_sweep(fresh, train, test), NOISE_ACCURACY)


def train_noise_svm(spark: SparkSession, folder: str) -> DataFrame:
    """The RBF classifier refitted on noisy train features; clean test accuracy."""
    _, train, _, test, _ = _rows(spark, folder)
    out = EV.train_noise_sweep(lambda: make_model("SVM", DEFAULTS["SVM"]), train, test)
    return spark.createDataFrame(out, NOISE_ACCURACY)


def scoring_throughput(spark: SparkSession, folder: str, model: str = "RF") -> DataFrame:
    """Time to score the test split with a fitted default model."""
    _, train, val, test, pre = _rows(spark, folder)
    fitted = make_model(model, DEFAULTS[model], val, len(pre.codes.labels)).fit(train)
    test = spread(test).persist()
    ms, n = EV.scoring_time(fitted, test)
    test.unpersist()
    return spark.createDataFrame(
        [(model, n, ms, ms / max(n, 1), n / (ms / 1000.0) if ms > 0 else None)],
        "model string, rows bigint, total_ms double, ms_per_row double, rows_per_s double",
    )


def filtered_accuracy(scored: DataFrame) -> float:
    """Accuracy over non-rejected labelled rows, 0 if all are rejected."""
    row = scored.where(F.col("label").isNotNull() & (F.col("prediction") != -1)).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")
    ).first()
    return float(row["a"] or 0.0)


def tune(model: str, train: DataFrame, val: DataFrame, k: int):
    """Grid search of ``model`` on val: (trials, winning position)."""
    net_kw = {"epochs": 35, "patience": 5} if model == "ANN" else {}
    score = filtered_accuracy if model == "ANN" else EV.accuracy_of
    return EV.grid_search(GRIDS[model], lambda p: make_model(model, p, val, k, **net_kw), train, val, score)


def grid_search(spark: SparkSession, folder: str, model: str = "SVM") -> DataFrame:
    """Every grid combination of one model scored on val, with the winner marked."""
    _, train, val, _, pre = _rows(spark, folder)
    trials, win = tune(model, train, val, len(pre.codes.labels))
    rows = [(pos, params_text(p), float(s), pos == win) for pos, p, s in trials]
    return spark.createDataFrame(rows, "position int, params string, val_score double, chosen boolean")
