"""The response network as a `pyspark.ml` estimator and model."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasPredictionCol, Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.operators.features import pooled_statistics
from mixspark.operators.network import Network, load_networks, score_one
from mixspark.operators.training import FitResult, TrainConfig, fit_network, save_network


class ResponseModel(Model, HasPredictionCol, MLWritable, MLReadable):
    """A trained network; adds the prediction averaged over the six component orders."""

    def __init__(self, network: Network, fit: FitResult | None = None):
        super().__init__()
        self.network, self.summary = network, fit

    def setPredictionCol(self, value: str) -> ResponseModel:
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), score_one(self.network, symmetric=True))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ResponseModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        save_network(SparkSession.getActiveSession(), self.model.network, path)


class _ModelReader(MLReader):
    def load(self, path: str) -> ResponseModel:
        spark = SparkSession.getActiveSession()
        (network,) = load_networks(spark.read.parquet(f"{path}/models"), spark.read.parquet(f"{path}/net_weights"))
        return ResponseModel(network)


class ResponseRegressor(Estimator):
    """Fits a `ResponseModel` to trials whose split column says train or val; other rows are ignored."""

    splitCol = Param(Params._dummy(), "splitCol", "column that holds train or val", typeConverter=TypeConverters.toString)

    def __init__(self, config: TrainConfig | None = None, splitCol: str = "split"):
        super().__init__()
        self.config = config or TrainConfig()
        self._set(splitCol=splitCol)

    def _fit(self, dataset: DataFrame) -> ResponseModel:
        split = F.col(self.getOrDefault(self.splitCol))
        train = dataset.where(split == "train")
        fit = fit_network(train, dataset.where(split == "val"), pooled_statistics(train), self.config)
        return ResponseModel(fit.network, fit)
