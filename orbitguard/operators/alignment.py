"""The full state of a spacecraft at every frame, however different its sensors' rates.

A frame holds readings of some sensors; the others still have their last value.
To give every frame all of them, a spacecraft's readings are cut into chunks of
time.  Each chunk first receives the latest earlier reading of every sensor, and
then streams its own readings in series order with one array of last values.
A task so holds one state, never a chunk, and chunks run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.operators.joins import lookup_join

# Shorter than the chunks of a series: a chunk here holds all sensors of a spacecraft.
CHUNK_MICROS = 600_000_000
BATCH_FRAMES = 4096

_FRAMES = "spacecraft_id string, ts_micros long, values array<double>, ages array<long>"


def carried_readings(known: DataFrame, chunks: DataFrame) -> DataFrame:
    """For each chunk of a spacecraft, every sensor's last reading before it.

    ``known`` has spacecraft_id, ordinal, _chunk, ts, reading_id and value.  A
    sensor's last reading in one chunk is carried into each later chunk up to
    the next one in which the sensor was read.
    """
    last = known.groupBy("spacecraft_id", "ordinal", "_chunk").agg(F.max(F.struct("ts", "reading_id", "value")).alias("last"))
    series = Window.partitionBy("spacecraft_id", "ordinal").orderBy("_chunk")
    last = last.withColumn("_next", F.lead("_chunk").over(series))
    lists = chunks.groupBy("spacecraft_id").agg(F.collect_list("_chunk").alias("_chunks"))
    later = F.filter("_chunks", lambda c: (c > F.col("_chunk")) & (F.col("_next").isNull() | (c <= F.col("_next"))))
    return lookup_join(last, lists, ["spacecraft_id"]).select(
        "spacecraft_id", F.explode(later).alias("_chunk"), "ordinal", "last.ts", "last.reading_id", "last.value"
    )


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted readings; emit a frame's state once all its readings are in."""
    run, frame, own = None, None, False
    values, times, seen = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, bool)
    done: list[tuple] = []

    def flush() -> pa.RecordBatch:
        sizes = np.cumsum([0, *(len(v) for _, _, v, _, _ in done)]).astype(np.int32)
        missing = ~np.concatenate([s for *_, s in done])
        lists = [
            pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(parts), kind, mask=missing, from_pandas=False))
            for parts, kind in (([v for _, _, v, _, _ in done], pa.float64()), ([a for _, _, _, a, _ in done], pa.int64()))
        ]
        head = [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())]
        done.clear()
        return pa.RecordBatch.from_arrays([*head, *lists], ["spacecraft_id", "ts_micros", "values", "ages"])

    for batch in batches:
        for spacecraft, chunk, ts, ordinal, value, carried, sensors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (spacecraft, chunk) != run or ts != frame:
                if own:
                    done.append((run[0], frame, values.copy(), frame - times, seen.copy()))
                    if len(done) >= BATCH_FRAMES:
                        yield flush()
                if (spacecraft, chunk) != run:
                    values, times, seen = np.zeros(sensors), np.zeros(sensors, np.int64), np.zeros(sensors, bool)
                run, frame, own = (spacecraft, chunk), ts, False
            own = own or not carried
            if ordinal is not None:
                values[ordinal], times[ordinal], seen[ordinal] = value, ts, True
    if own:
        done.append((run[0], frame, values.copy(), frame - times, seen.copy()))
    if done:
        yield flush()


def aligned_snapshots(resolved: DataFrame, catalog: DataFrame, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """One row per frame with the latest value of every catalogued sensor at that time.

    ``resolved`` holds clean readings matched to the catalog (``ordinal`` is null
    for unknown sensors); redeliveries do no harm.  Columns: spacecraft_id, ts,
    sensor_ids (by ordinal, the same in all frames of a spacecraft), values and
    ages (microseconds since the reading; 0 in its own frame).  A sensor without
    a reading yet has null in both.  The result does not depend on the chunks.
    """
    rows = resolved.select(
        "spacecraft_id", F.floor(F.unix_micros("ts") / chunk_micros).cast("long").alias("_chunk"), "ordinal", "ts", "reading_id", "value"
    )
    earlier = carried_readings(rows.where("ordinal is not null"), rows.select("spacecraft_id", "_chunk").distinct())
    ids = catalog.groupBy("spacecraft_id").agg(F.array_sort(F.collect_list(F.struct("ordinal", "sensor_id"))).alias("ids"))
    ids = ids.select("spacecraft_id", F.col("ids.sensor_id").alias("sensor_ids"))
    both = rows.withColumn("carried", F.lit(False)).unionByName(earlier.withColumn("carried", F.lit(True)))
    sized = lookup_join(both, ids.select("spacecraft_id", F.size("sensor_ids").alias("sensors")), ["spacecraft_id"], "left")
    # What is carried in is older than the chunk, so it comes first by itself.
    streamed = sized.repartition("spacecraft_id", "_chunk").sortWithinPartitions("spacecraft_id", "_chunk", "ts", "reading_id").select(
        "spacecraft_id", "_chunk", F.unix_micros("ts").alias("ts"), "ordinal", "value", "carried", F.coalesce("sensors", F.lit(0)).alias("sensors")
    )
    return lookup_join(streamed.mapInArrow(_fill, _FRAMES), ids, ["spacecraft_id"], "left").select(
        "spacecraft_id",
        F.timestamp_micros("ts_micros").alias("ts"),
        F.coalesce("sensor_ids", F.array().cast("array<string>")).alias("sensor_ids"),
        "values",
        "ages",
    )
