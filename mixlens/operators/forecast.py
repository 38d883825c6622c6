"""Demand-forecast accuracy and a consumption model trained with Spark ML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.functions.exprs import kept, no_nan, trimmed
from mixlens.operators.energy import with_calendar
from mixlens.operators.quality import HORIZONS


def _horizon_rows(readings: DataFrame, keys: list[str]) -> DataFrame:
    rows = with_calendar(kept(readings)).filter(F.col("year").isNotNull()) if "year" in keys else kept(readings)
    return rows.select(*keys, "consommation", F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), no_nan(F.col(c)).alias("forecast")) for h, c in HORIZONS])))


def forecast_error_metrics(readings: DataFrame) -> DataFrame:
    """MAE, RMSE, bias and R² of each forecast horizon per zone and year.

    R² uses the spread of consumption about its mean over the same rows,
    taken from the population variance (a numerically stable aggregate).
    """
    rows = _horizon_rows(readings, ["zone_id", "year"])
    has = F.col("forecast").isNotNull()
    err = F.when(has, F.col("forecast") - F.col("consommation"))
    agg = rows.groupBy("zone_id", "year", "horizon").agg(
        F.count(err).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("_mse"),
        F.avg(err).alias("bias"), F.sum(err * err).alias("_sse"),
        F.var_pop(F.when(has, F.col("consommation"))).alias("_var"))
    sst = F.col("_var") * F.col("n")
    return agg.select("zone_id", "year", "horizon", "n", "mae", F.sqrt("_mse").alias("rmse"), "bias",
                      F.when(sst != 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def forecast_bias_by_hour(readings: DataFrame) -> DataFrame:
    """Mean error and mean absolute error of each horizon by time of day."""
    rows = _horizon_rows(readings, ["heures"]).filter(F.col("forecast").isNotNull())
    err = F.col("forecast") - F.col("consommation")
    return rows.groupBy("horizon", "heures").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_error"), F.avg(F.abs(err)).alias("mean_abs_error"))


FORECAST_ERROR_METRICS_SQL = """
WITH k AS (
  SELECT zone_id, CAST(year(try_cast(date_text AS DATE)) AS INTEGER) AS year, consommation, u.horizon,
         u.forecast
  FROM mix_readings,
       LATERAL (VALUES ('J-1', CASE WHEN isnan(prevision_j1) THEN NULL ELSE prevision_j1 END),
                       ('J', CASE WHEN isnan(prevision_j) THEN NULL ELSE prevision_j END)) AS u(horizon, forecast)
  WHERE consommation IS NOT NULL AND NOT isnan(consommation)),
f AS (SELECT *, CASE WHEN forecast IS NOT NULL THEN forecast - consommation END AS e,
             avg(CASE WHEN forecast IS NOT NULL THEN consommation END)
               OVER (PARTITION BY zone_id, year, horizon) AS cmean
      FROM k)
SELECT zone_id, year, horizon, count(e) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
       CASE WHEN sum(CASE WHEN e IS NOT NULL THEN (consommation - cmean) ^ 2 END) <> 0
            THEN 1 - sum(e * e) / sum(CASE WHEN e IS NOT NULL THEN (consommation - cmean) ^ 2 END) END AS r2
FROM f GROUP BY 1, 2, 3
"""

FORECAST_BIAS_BY_HOUR_SQL = """
SELECT u.horizon, heures, count(*) AS n, avg(u.forecast - consommation) AS mean_error,
       avg(abs(u.forecast - consommation)) AS mean_abs_error
FROM mix_readings,
     LATERAL (VALUES ('J-1', CASE WHEN isnan(prevision_j1) THEN NULL ELSE prevision_j1 END),
                     ('J', CASE WHEN isnan(prevision_j) THEN NULL ELSE prevision_j END)) AS u(horizon, forecast)
WHERE consommation IS NOT NULL AND NOT isnan(consommation) AND u.forecast IS NOT NULL
GROUP BY 1, 2
"""


# ---- consumption model ---------------------------------------------------------------

TRAIN_END = "2022-12-31"


def model_features(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Calendar and zone features of kept readings; no measure column is used as a feature."""
    rows = with_calendar(kept(readings)).filter(F.col("date").isNotNull())
    z = zones.select("zone_id", "kind", "border_zone")
    rows = rows.join(z, "zone_id", "left")
    return rows.select("source_file", "line_no", *_feature_columns(trimmed(F.col("perimetre"))))


def slot_features(slots: DataFrame, zones: DataFrame) -> DataFrame:
    """The same features for slots that no export describes: the region comes from the zone register.

    ``slots`` has zone_id, date_text, heures and consommation, which may be
    unknown; its other columns are kept.
    """
    own = [c for c in slots.columns if c not in ("zone_id", "consommation")]
    rows = with_calendar(slots).join(zones.select("zone_id", "kind", "region"), "zone_id", "left")
    return rows.select(*own, *_feature_columns(F.coalesce("region", F.lit("unknown"))))


def training_rows(features: DataFrame) -> DataFrame:
    """The rows with a consumption value up to the end of the training years."""
    return kept(features).filter(F.col("date") <= F.lit(TRAIN_END).cast("date"))


def _feature_columns(region: Column) -> list[Column]:
    return [
        F.col("zone_id"), F.col("date"), F.col("consommation"),
        F.col("zone_id").cast("string").alias("zone_key"),
        F.col("heures").alias("slot_key"),
        F.col("month").cast("string").alias("month_key"),
        F.dayofweek("date").cast("string").alias("dow_key"),
        F.coalesce(F.col("kind"), F.lit("unknown")).alias("kind_key"),
        region.alias("region_key"),
        (F.col("year") - F.lit(2012)).cast("double").alias("trend"),
        F.asinh("consommation").alias("label")]


def consumption_pipeline():
    """A linear model of asinh(consumption): zone + time of day + month + weekday + kind + trend.

    Like a logarithm, asinh makes the additive model a multiplicative profile
    per zone, but it is also defined for zero and negative consumption. The
    model is fitted by distributed least squares.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    keys = ["zone_key", "slot_key", "month_key", "dow_key", "kind_key", "region_key"]
    indexer = StringIndexer(inputCols=keys, outputCols=[f"{k}_ix" for k in keys], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{k}_ix" for k in keys], outputCols=[f"{k}_oh" for k in keys],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{k}_oh" for k in keys] + ["trend"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4, elasticNetParam=0.0,
                             maxIter=200)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_and_evaluate(readings: DataFrame, zones: DataFrame, model_path: str,
                       predictions_path: str) -> DataFrame:
    """Trains on readings up to 2022, saves the model, writes test predictions, returns metrics."""
    feats = model_features(readings, zones)
    train = feats.filter(F.col("date") <= F.lit(TRAIN_END).cast("date"))
    test = feats.filter(F.col("date") > F.lit(TRAIN_END).cast("date"))
    fitted = consumption_pipeline().fit(train)
    fitted.write().overwrite().save(model_path)
    scored = fitted.transform(test).select("source_file", "line_no", "zone_id", "date", "consommation",
                                           F.sinh("prediction").alias("prediction"))
    scored.write.mode("overwrite").parquet(predictions_path)
    return regression_metrics(scored.sparkSession.read.parquet(predictions_path))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """n, MAE, RMSE and R² (about the mean of the scored rows) as (metric, value) rows."""
    e = F.col("prediction") - F.col("consommation")
    agg = scored.agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg(F.abs(e)).alias("mae"),
                     F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("_sse"),
                     F.var_pop("consommation").alias("_var"))
    r2 = F.when(F.col("_var") * F.col("n") != 0, F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n")))
    items = [("n", F.col("n")), ("mae", F.col("mae")), ("rmse", F.col("rmse")), ("r2", r2)]
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in items])))


def errors_by_zone(scored: DataFrame) -> DataFrame:
    """Per zone its training and test rows, and MAE, RMSE and R² over the test rows; ``scored`` has all rows."""
    tested = F.col("date") > F.lit(TRAIN_END).cast("date")
    actual = F.when(tested, F.col("consommation"))
    error = F.col("prediction") - actual
    spread = F.when(F.min(actual) < F.max(actual), F.var_pop(actual) * F.count(actual))
    return scored.groupBy("zone_id").agg(
        F.count_if(~tested).alias("n_train"), F.count_if(tested).alias("n_test"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), (1 - F.sum(error * error) / spread).alias("r2"))


def zone_mean_baseline(readings: DataFrame) -> DataFrame:
    """Metrics of predicting each zone's training mean (overall mean for unseen zones)."""
    rows = with_calendar(kept(readings)).filter(F.col("date").isNotNull())
    train = rows.filter(F.col("date") <= F.lit(TRAIN_END).cast("date"))
    test = rows.filter(F.col("date") > F.lit(TRAIN_END).cast("date"))
    per_zone = train.groupBy("zone_id").agg(F.avg("consommation").alias("zm"))
    overall = train.agg(F.avg("consommation")).first()[0]
    scored = test.join(per_zone, "zone_id", "left").select(
        "consommation", F.coalesce(F.col("zm"), F.lit(overall)).alias("prediction"))
    return regression_metrics(scored)
