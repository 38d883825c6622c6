"""The consumption model next to the live feed: how far its predictions are from the values that arrive."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.exprs import no_nan
from mixlens.operators.forecast import TRAIN_END, slot_features, training_rows
from mixlens.operators.model_selection import FittedPipeline, LogLinearModel
from mixlens.sources.published import current_version, publish
from mixlens.streaming.realtime import FILES_PER_BATCH, SLOT, current_values, run_to_end, update_stream
from mixlens.streaming.sinks import resolved_table, write_batch

SCHEMA = ("zone_id bigint, reading_date date, slot_start string, nature string, actual_mw double, predicted_mw double, "
          "error_mw double")


def saved_model(readings: DataFrame, zones: DataFrame, work: str) -> FittedPipeline:
    """The model that an earlier run saved in ``work``, or a new one, trained on the readings up to 2022 and saved.

    A table names the model's folder once that is complete, so a run that was
    stopped while saving leaves nothing that a later one would load.
    """
    spark = readings.sparkSession
    named = current_version(spark, f"{work}/model")
    if named is None:
        folder = f"{work}/pipeline-{uuid.uuid4().hex}"
        features = slot_features(readings.select("zone_id", "date_text", "heures", "consommation"), zones)
        LogLinearModel().fit(training_rows(features)).save(folder)
        named = publish(spark, f"{work}/model", spark.createDataFrame([(folder,)], "folder string").write.parquet)
    return FittedPipeline(PipelineModel.load(spark.read.parquet(named).first()["folder"]))


def live_forecast_check(spark: SparkSession, source: str, work: str, readings: DataFrame, zones: DataFrame,
                        files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Prediction, current value and error of each half-hour after the training years that the feed has reported.

    Each batch predicts the half-hours that it changed. A revision corrects the
    error and leaves the prediction as it was, because the model stays the same
    and uses only the zone and the time.
    """
    model = saved_model(readings, zones, work)
    updates = update_stream(spark, source, files_per_batch).filter(
        (F.col("measure") == "Consommation") & (F.col("reading_date") > F.lit(TRAIN_END).cast("date")))

    def check(batch: DataFrame, batch_id: int) -> None:
        slots = batch.select(*SLOT, "nature", F.col("reading_date").cast("string").alias("date_text"),
                             F.col("slot_start").alias("heures"), F.col("value_mw").alias("consommation"))
        write_batch(model.predict(slot_features(slots, zones)).select(
            *SLOT, "nature", F.col("consommation").alias("actual_mw"), F.col("prediction").alias("predicted_mw"),
            (F.col("prediction") - no_nan(F.col("consommation"))).alias("error_mw")), f"{work}/table", batch_id)

    run_to_end(current_values(updates), f"{work}/checkpoint", check)
    return resolved_table(spark, f"{work}/table", SLOT, SCHEMA)
