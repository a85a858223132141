"""Daily departures of each station, forecast from its past by a regression on weekdays."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators.rides import unique_rides
from velora.session import stored

#: A station's mean on training days, as it is on each weekday (1 = Sunday .. 7 = Saturday) and 0 on the others.
_INPUTS = [f"mean_{day}" for day in range(1, 8)]


@dataclass
class Calendar:
    """The days from the first to the last ride, without gaps. The last fifth, one at least, are for testing."""

    first: date
    last: date

    @property
    def first_test(self) -> date:
        return self.last - timedelta(days=max(1, ((self.last - self.first).days + 1) // 5) - 1)

    @property
    def n_training(self) -> int:
        return (self.first_test - self.first).days


def daily_departures(rides: DataFrame) -> tuple[DataFrame, Calendar | None]:
    """``station_id, day, departures`` for the dates with any, and the calendar (None without a ride)."""
    r = unique_rides(rides, ["start_station_id", "starttime"]).groupBy(
        F.col("start_station_id").alias("station_id"), F.to_date("starttime").alias("day")
    ).agg(F.count(F.lit(1)).alias("departures"))
    counts = stored(r, "daily-departures")
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    return counts.filter(F.col("station_id").isNotNull()), Calendar(first, last) if first else None


def _on_days(means: DataFrame, counts: DataFrame, first: date, last: date) -> DataFrame:
    """Every station on every day, with its departures (0 if there are none) and the inputs of the regression."""
    rows = means.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    rows = rows.join(counts, ["station_id", "day"], "left").fillna(0, ["departures"])
    return rows.withColumns({name: F.when(F.dayofweek("day") == i, F.col("mean")).otherwise(0.0) for i, name in enumerate(_INPUTS, 1)})


@dataclass
class DemandModel:
    """Each station's mean on training days, and the regression that turns it into an expectation per weekday."""

    regression: LinearRegressionModel
    means: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.means.write.parquet(f"{path}/means")
        self.regression.save(f"{path}/regression")

    @staticmethod
    def load(spark: SparkSession, path: str) -> DemandModel:
        return DemandModel(LinearRegressionModel.load(f"{path}/regression"), spark.read.parquet(f"{path}/means"))

    def predict(self, counts: DataFrame, first: date, last: date) -> DataFrame:
        """``station_id, day, departures, prediction`` for each of its stations and days; ``counts`` gives departures."""
        rows = VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(_on_days(self.means, counts, first, last))
        expected = F.greatest("prediction", F.lit(0.0)).alias("prediction")
        return self.regression.transform(rows).select("station_id", "day", "departures", expected)


def fit_demand(counts: DataFrame, calendar: Calendar, ridge: float = 0.01) -> DemandModel:
    """Fit a station's departures as its own mean times a factor per weekday that all stations share.

    Only training days are read. Stations without a departure there are unknown to the model.
    """
    known = counts.filter(F.col("day") < F.lit(calendar.first_test))
    means = stored(known.groupBy("station_id").agg((F.sum("departures") / calendar.n_training).alias("mean")), "station-means")
    rows = _on_days(means, known, calendar.first, calendar.first_test - timedelta(days=1))
    features = VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(rows)
    regression = LinearRegression(labelCol="departures", regParam=ridge, fitIntercept=False, standardization=False)
    return DemandModel(regression.fit(features), means)


def demand_forecast(rides: DataFrame, save_to: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The forecast for the test days, and its error.

    The forecast has ``station_id, day, departures, prediction`` for every station with a departure on a training day. The
    error is ``model, rmse`` of the forecast and of predicting one mean over all these stations and training days. Both are
    empty if there is no training day with a departure. The model is saved to ``save_to`` if that is given.
    """
    spark = rides.sparkSession
    counts, calendar = daily_departures(rides)
    if calendar is None or not counts.filter(F.col("day") < F.lit(calendar.first_test)).limit(1).count():
        return (spark.createDataFrame([], "station_id int, day date, departures bigint, prediction double"),
                spark.createDataFrame([], "model string, rmse double"))
    model = fit_demand(counts, calendar)
    if save_to:
        model.save(save_to)
    forecast = model.predict(counts, calendar.first_test, calendar.last)
    mean = model.means.agg(F.avg("mean")).first()[0]

    def error(name: str, prediction: Column) -> DataFrame:
        off = F.col("departures") - prediction
        return forecast.agg(F.sqrt(F.avg(off * off)).alias("rmse")).select(F.lit(name).alias("model"), "rmse")

    return forecast, error("forecast", F.col("prediction")).union(error("mean", F.lit(mean)))
