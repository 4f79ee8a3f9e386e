"""Streaming attack detection on plant sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripline.models.subspace import (
    MODEL_SCHEMA,
    prepare_residual_models,
    with_residuals,
)
from tripline.plans.sensors.residuals import (
    RESIDUAL_THRESHOLD,
    residual_alarm_flag,
    fit_plant_models,
)
from tripline.plans.sensors.sets import (
    PLANT_KEYS,
    TRAIN,
    SensorSets,
    label_readings,
    read_readings,
)
from tripline.sources.store import Store
from tripline.streaming.runs import StreamRun
from tripline.streaming.sinks import BatchTable

ALARM_SCHEMA = (
    "reading_id long, plant_id long, ts timestamp_ntz, residual double, alarm int"
)


def stream_pca_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    threshold: float = RESIDUAL_THRESHOLD,
) -> DataFrame:
    """Score each incoming reading of the attack recording against a frozen subspace model.

    The first run fits `frozen_models` on the normal recording. Readings are standardised as in
    training, so each is scored independently. Each is appended to `live_alarms` exactly once.
    """
    run = StreamRun(Store(spark, output_dir), data_dir, files_per_batch, poll_seconds)
    if not run.store.has("frozen_models"):
        normal_readings = read_readings(spark, data_dir).filter("recording = 'normal'")
        sensor_sets = SensorSets(normal_readings.withColumn("split", lit(TRAIN)))
        run.store.save("frozen_models", fit_plant_models(sensor_sets))
    frozen_models = run.store.load("frozen_models", f"plant_id long, {MODEL_SCHEMA}")
    models = prepare_residual_models(frozen_models, PLANT_KEYS)
    alarms = BatchTable(run.store, "live_alarms", ALARM_SCHEMA)
    passthrough_columns = ["reading_id", "plant_id", "ts"]

    def score_readings(readings: DataFrame, batch_id: int) -> None:
        scored = with_residuals(readings, "signals", models, PLANT_KEYS)
        alarms.append(
            scored.select(
                *passthrough_columns,
                "residual",
                residual_alarm_flag(threshold).alias("alarm"),
            ),
            batch_id,
        )

    stream = label_readings(run.source("sensor_readings"))
    attack_readings = stream.filter("recording = 'attack'").select(
        *passthrough_columns, "signals"
    )
    run.process(attack_readings.writeStream.foreachBatch(score_readings), "live_alarms")
    return alarms.read()
