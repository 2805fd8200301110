"""The forecaster as a ``pyspark.ml`` Estimator and Model.

``ExceedanceForecaster().fit(readings)`` runs the whole training recipe on
hourly readings and returns an ``ExceedanceForecastModel``.  The model's
``transform`` scores scoring requests (id, station_name, hist_start) against
the recent readings it was given, adding ``y_prob``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tidewise.plans import forecaster as fc
from tidewise.session import run_folder


class ExceedanceForecastModel(Model):
    def __init__(self, forecaster: fc.Forecaster, recent: DataFrame | None = None):
        super().__init__()
        self.forecaster = forecaster
        self.recent = recent

    def setRecentReadings(self, recent: DataFrame) -> "ExceedanceForecastModel":
        self.recent = recent
        return self

    def save(self, path: str) -> None:
        fc.save(self.recent.sparkSession if self.recent is not None else _active(), self.forecaster, path)

    @classmethod
    def load(cls, path: str) -> "ExceedanceForecastModel":
        return cls(fc.load(_active(), path))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.recent is None:
            raise ValueError("set the recent readings to score with setRecentReadings")
        scores = fc.score(self.forecaster, dataset.sparkSession, self.recent,
                          dataset.select("id", "station_name", "hist_start"))
        return dataset.join(scores, "id", "left")


class ExceedanceForecaster(Estimator):
    def __init__(self, config: fc.SearchConfig = fc.SearchConfig(),
                 official: DataFrame | None = None, bundle_dir: str | None = None):
        super().__init__()
        self.config = config
        self.official = official
        self.bundle_dir = bundle_dir

    def _fit(self, dataset: DataFrame) -> ExceedanceForecastModel:
        spark = dataset.sparkSession
        bundle = self.bundle_dir or run_folder(spark, "bundle")
        run = fc.train(spark, dataset, self.official, bundle, self.config)
        return ExceedanceForecastModel(run.forecaster)


def _active():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()
