"""Scoring and segmentation as `pyspark.ml` stages that can be fitted once, saved and applied later.

model = Pipeline(stages=[ScoreScaler(), SegmentationSelector()]).fit(indicators)
model.save(path)
PipelineModel.load(path).transform(new_indicators)
"""
