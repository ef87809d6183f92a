"""Names, types and fixed vocabularies of the bean-grading tables.

Everything that is specific to the bean-shape data set lives here, so the
operators can stay generic: they take column lists and maps as parameters and
these constants are only the default preset.
"""

from __future__ import annotations

import math

from pyspark.sql import types as T

# The 16 shape measurements, in the order every feature array uses.
FEATURES = [
    "Area",
    "Perimeter",
    "MajorAxisLength",
    "MinorAxisLength",
    "AspectRation",
    "Eccentricity",
    "ConvexArea",
    "EquivDiameter",
    "Extent",
    "Solidity",
    "roundness",
    "Compactness",
    "ShapeFactor1",
    "ShapeFactor2",
    "ShapeFactor3",
    "ShapeFactor4",
]

# Measurements that land as text and need parsing.
TEXT_FEATURES = ["Solidity", "Compactness"]

# Measurements that land as numbers (the 14 the raw outlier audit looks at).
NUMERIC_FEATURES = [f for f in FEATURES if f not in TEXT_FEATURES]

LABEL = "Class"

# The seven varieties; a variety's position in this list is its class code.
CLASS_NAMES = ["BARBUNYA", "BOMBAY", "CALI", "DERMASON", "HOROZ", "SEKER", "SIRA"]

# Whole-value fixes of the digit-for-letter typing slips, applied after trimming
# and upper-casing a label.
LABEL_TYPOS = {
    "D3RMAS0N": "DERMASON",
    "S3K3R": "SEKER",
    "B0MBAY": "BOMBAY",
    "H0R0Z": "HOROZ",
}

# Characters with the Unicode White_Space property, as one regex class usable by
# both Java regexes and RE2.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A number written plainly: optional sign, digits with an optional fraction, and
# an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# What is left after deleting every character but digits, '.' and '-' must look
# like this to be read as a number.
STRIPPED_NUMBER = r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Text that stands for a missing value.
NULL_TOKENS = ["", "?", "nan", "None"]

FOUR_PI = 4.0 * math.pi

SPLITS = ["train", "val", "test"]

# The declared schema of a landed scan row.
SCAN_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("lot_code", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("Area", T.LongType()),
        T.StructField("Perimeter", T.DoubleType()),
        T.StructField("MajorAxisLength", T.DoubleType()),
        T.StructField("MinorAxisLength", T.DoubleType()),
        T.StructField("AspectRation", T.DoubleType()),
        T.StructField("Eccentricity", T.DoubleType()),
        T.StructField("ConvexArea", T.LongType()),
        T.StructField("EquivDiameter", T.DoubleType()),
        T.StructField("Extent", T.DoubleType()),
        T.StructField("Solidity", T.StringType()),
        T.StructField("roundness", T.DoubleType()),
        T.StructField("Compactness", T.StringType()),
        T.StructField("ShapeFactor1", T.DoubleType()),
        T.StructField("ShapeFactor2", T.DoubleType()),
        T.StructField("ShapeFactor3", T.DoubleType()),
        T.StructField("ShapeFactor4", T.DoubleType()),
        T.StructField("Class", T.StringType()),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)

TRAINING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("setting", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("train_loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

TRIAL_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("value", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("val_accuracy", T.DoubleType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "bean_scans": SCAN_SCHEMA,
    "model_scores": SCORE_SCHEMA,
    "run_results": RESULT_SCHEMA,
    "training_log": TRAINING_LOG_SCHEMA,
    "tuning_trials": TRIAL_SCHEMA,
}

# Columns whose equal values mark redelivered copies of one event.
COPY_KEYS = {
    "bean_scans": "row_id",
    "model_scores": "score_id",
    "run_results": "result_id",
    "training_log": "log_id",
    "tuning_trials": "trial_id",
}
