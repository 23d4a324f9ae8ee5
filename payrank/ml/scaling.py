"""Pipeline stages that fit a score scale on one portfolio and apply it to any customers."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from payrank.operators.features import with_features
from payrank.operators.scoring import (
    add_score,
    add_score_with_bounds,
    clip_score,
    compute_scale_bounds,
)


class ScoreScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the minimum and maximum of the five indicators and of their total points."""

    def _fit(self, dataset: DataFrame) -> "ScoreScalerModel":
        return ScoreScalerModel()._set(
            scale=compute_scale_bounds(add_score(dataset)).first().asDict()
        )


class ScoreScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the points, their total, the score and the `features` to each customer independently.

    Points fall outside [0, 1] for customers beyond the fitted range, but the score is clipped.
    """

    scale = Param(
        Params._dummy(), "scale", "the min_ and max_ of each indicator and of the total"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(
            clip_score(add_score_with_bounds(dataset, self.getOrDefault(self.scale)))
        )
