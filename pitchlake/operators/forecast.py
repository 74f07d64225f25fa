"""Next-matchday score forecast from each player's rating history and role.

For every rated matchday the features describe only what was known before it:
recent form, season-to-date mean, experience and role.  A linear model is fit
on the history of all but the newest season, checked on the newest season, and
then applied to the current players to forecast the season's next matchday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ROLES = ("P", "D", "C", "A")
FEATURES = ("form_points", "season_points", "played", "last_points", *[f"role_{r}" for r in ROLES])


def forecast_features(scores: DataFrame) -> DataFrame:
    """Per rated (source_id, season, matchday): features from earlier matchdays only,
    and ``target`` = the points of that matchday.  ``scores`` carries points, role
    and status of the matchday fact."""
    rated = scores.where(F.col("status") == "rated").withColumn("role", F.upper(F.trim(F.col("role"))))
    w = Window.partitionBy("source_id", "season").orderBy("matchday")
    before5 = w.rowsBetween(-5, -1)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return rated.select(
        "source_id",
        "season",
        "matchday",
        "role",
        F.col("points").alias("target"),
        F.avg("points").over(before5).alias("form_points"),
        F.avg("points").over(before).alias("season_points"),
        F.count("points").over(before).cast("double").alias("played"),
        F.lag("points").over(w).alias("last_points"),
    )


def current_features(scores: DataFrame, season: str) -> DataFrame:
    """Features of every player rated in ``season``, for the matchday after its last one."""
    scores = scores.where(F.col("season") == F.lit(season))
    upcoming = (scores.agg(F.max("matchday")).first()[0] or 0) + 1
    rated = scores.where(F.col("status") == "rated").withColumn("role", F.upper(F.trim(F.col("role"))))
    w = Window.partitionBy("source_id", "season").orderBy(F.desc("matchday"))
    last = rated.withColumn("_rk", F.row_number().over(w))
    agg = last.groupBy("source_id", "season").agg(
        F.max_by("role", "matchday").alias("role"),
        F.avg(F.when(F.col("_rk") <= 5, F.col("points"))).alias("form_points"),
        F.avg("points").alias("season_points"),
        F.count("points").cast("double").alias("played"),
        F.max_by("points", "matchday").alias("last_points"),
    )
    return agg.withColumn("next_matchday", F.lit(upcoming))


def _design(df: DataFrame, prior: float) -> DataFrame:
    filled = df.select(
        "*",
        *[F.when(F.col("role") == r, 1.0).otherwise(0.0).alias(f"role_{r}") for r in ROLES],
    )
    return filled.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(prior) if c != "played" else F.lit(0.0)).alias(f"x_{c}") for c in FEATURES]
    )


def fit_forecast(history: DataFrame, prior: float):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembler = VectorAssembler(inputCols=[f"x_{c}" for c in FEATURES], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="target", regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(_design(history, prior))


def score_forecast(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(forecast of the newest season's next matchday, backtest rows of the newest season)."""
    feats = forecast_features(scores)
    newest = feats.agg(F.max("season")).first()[0]
    train = feats.where(F.col("season") < F.lit(newest))
    if train.limit(1).count() == 0:
        train = feats
    prior = train.agg(F.avg("target")).first()[0] or 0.0
    model = fit_forecast(train, prior)
    backtest = model.transform(_design(feats.where(F.col("season") == F.lit(newest)), prior)).select(
        "source_id", "season", "matchday", "target", F.col("prediction").alias("predicted_points"), "season_points"
    )
    current = model.transform(_design(current_features(scores, newest), prior)).select(
        "source_id", "season", "next_matchday", "role", "form_points", "season_points", F.col("prediction").alias("predicted_points")
    )
    return current, backtest
