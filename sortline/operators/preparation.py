"""The feature preparation as a stage of a Spark ML pipeline.

Fitted state is a few numbers for each feature and a list of labels, kept as one
parameter. A saved pipeline therefore needs nothing but Spark's own format, and a later
session loads it with ``PipelineModel.load``.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from sortline.operators.features import ClipModel, LabelCodes, NotFitted, Preprocessor, ScaleModel


class FeaturePreparation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns clip bounds, scaler and label codes from the train rows of a cleaned table.

    With ``clipBySplit`` each split is capped by its own bounds, else all rows by train's,
    as scoring a new batch needs.
    """

    clipBySplit = Param(Params._dummy(), "clipBySplit", "cap each split by its own bounds", TypeConverters.toBoolean)

    def __init__(self, clipBySplit: bool = True):
        super().__init__()
        self._set(clipBySplit=clipBySplit)

    def _fit(self, dataset: DataFrame) -> FeaturePreparationModel:
        return FeaturePreparationModel.of(Preprocessor(clip_by_split=self.getOrDefault("clipBySplit")).fit(dataset))


class FeaturePreparationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features`` and ``label`` to cleaned rows; a label that train lacks is an error."""

    state = Param(Params._dummy(), "state", "the fitted state as JSON", TypeConverters.toString)

    @classmethod
    def of(cls, fitted: Preprocessor) -> FeaturePreparationModel:
        model = cls()
        model._set(state=json.dumps(asdict(fitted)))
        return model

    def preprocessor(self) -> Preprocessor:
        if not self.isSet("state"):
            raise NotFitted("fit the preparation on train rows before applying it")
        state = json.loads(self.getOrDefault("state"))
        parts = {"train_clip": ClipModel, "scaler": ScaleModel, "codes": LabelCodes}
        return Preprocessor(**state | {name: kind(**state[name]) for name, kind in parts.items()})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preprocessor().transform(dataset)
