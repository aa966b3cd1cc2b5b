"""The dataset build over a stream of arriving files (Structured Streaming).

Files are read with a file stream source, oldest first, so the source's checkpoint records which
files were processed and a restarted query picks up only new ones.

The two files of a sample meet in keyed state (``applyInPandasWithState``), which holds the time of
an image without an annotation, or an annotation (a small file) without an image. Once both are there,
the state of the sample is dropped. So the work of a micro-batch depends on what arrives, not on how
much came before, and the state on how many files lack their partner. With very many of those, keep
the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).

Each micro-batch (``foreachBatch``) builds both training sets for the annotations that have an older
image, whose bytes are read from the source by path and decoded once, and records an outcome for each
annotation. Folders are named by micro-batch id and rewritten when a batch is replayed, so a replay
after a failure counts nothing twice. An annotation whose image is younger is reported as
``late_image`` (the stream never fails on it); every other outcome equals the batch build's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from colonyframe.functions import paths
from colonyframe.operators.samples import image_status, json_reason, parse_annotations
from colonyframe.plans.datasets import build
from colonyframe.session import ship_package
from colonyframe.sources.files import LISTING_COLUMNS

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
#: Files of a folder that a micro-batch takes at most, unless the caller says otherwise.
FILES_PER_TRIGGER = 1000

#: Image paths (``image_path``) -> the listing rows of those files.
Reader = Callable[[DataFrame], DataFrame]


def _source(spark: SparkSession, source: str, max_files: int | None,
            listing: str | None) -> tuple[DataFrame, Reader]:
    """The stream of a collection and a reader of single files: a folder of files, or, with ``listing`` (a
    name or glob), Parquet listings of such files inside the ``source`` folder, each a file or a folder of parts."""
    if listing:
        listings = f"{source.rstrip('/')}/{{{listing}}}"  # a stream takes a single file only by a pattern
        stream = spark.readStream.schema(LISTING_SCHEMA)
        if max_files:
            stream = stream.option("maxFilesPerTrigger", max_files)
        static = spark.read.schema(LISTING_SCHEMA).parquet(listings)

        def listed(wanted: DataFrame) -> DataFrame:
            span = wanted.agg(F.min("image_path").alias("lo"), F.max("image_path").alias("hi")).first()
            near = static.filter(F.col("path").between(span["lo"], span["hi"]))  # reaches the scan
            return near.join(F.broadcast(wanted.withColumnRenamed("image_path", "path")), "path", "left_semi")

        return stream.parquet(listings), listed
    stream = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
              .schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("maxFilesPerTrigger", max_files or FILES_PER_TRIGGER))
    rename = [F.col("path"), F.col("modificationTime").alias("modification_time"), "length", "content"]

    def opened(wanted: DataFrame) -> DataFrame:
        # at most one for each annotation of a micro-batch; characters of glob patterns stand for themselves
        names = [re.sub(r"([\[\]{}*?\\])", r"\\\1", r["image_path"]) for r in wanted.collect()]
        if not names:
            return spark.createDataFrame([], LISTING_SCHEMA)
        return spark.read.format("binaryFile").load(names).select(*rename)

    return stream.load(source).select(*rename), opened


EVENT_SCHEMA = f"{LISTING_SCHEMA}, reason string"
#: What is kept of a sample until both of its files are there.
STATE_SCHEMA = "image_time timestamp, modification_time timestamp, length bigint, content binary"


def _pair(key: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """An event whenever there is news of an annotation: it can be built (no ``reason``), its image is younger
    (``late_image``), or there is none yet (``missing_image``; another event follows once there is one)."""
    image_time, *note = state.get if state.exists else (None,) * 4
    news = False
    for rows in arrived:
        for row in rows.itertuples(index=False):
            if row.is_annotation:
                note, news = [row.modification_time, row.length, row.content], True
            else:
                image_time = row.modification_time
    if note[0] is None or image_time is None:
        state.update((image_time, *note))
        reason = "missing_image"
    else:
        state.remove()
        reason = "late_image" if image_time > note[0] else None
        news = True
    if news:
        yield pd.DataFrame([(f"{key[0]}{paths.ANNOTATION_SUFFIX}", *note, reason)],
                           columns=["path", "modification_time", "length", "content", "reason"])


def _events(files: DataFrame) -> DataFrame:
    """News of annotations in a stream of files. Of an image, only its time goes into the state."""
    note = paths.has_suffix("path", paths.ANNOTATION_SUFFIX)
    image = paths.has_suffix("path", paths.IMAGE_SUFFIX)
    keyed = files.where(note | image).select(
        F.when(note, paths.sample_key("path")).otherwise(paths.drop_suffix("path", paths.IMAGE_SUFFIX)).alias("sample"),
        note.alias("is_annotation"), "modification_time", "length", F.when(note, F.col("content")).alias("content"))
    return keyed.groupBy("sample").applyInPandasWithState(_pair, EVENT_SCHEMA, STATE_SCHEMA, "update", "NoTimeout")


def _record_batch(batch: DataFrame, batch_id: int, reader: Reader, state: str, out_root: str | None) -> None:
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{state}/events/batch={batch_id}")  # the state advances once
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{state}/events/batch={batch_id}")
    parsed = parse_annotations(events)
    reasons = parsed.select("path", "image_path", "labels", json_reason(parsed, True).alias("_json")).join(
        events.select("path", "reason"), "path")
    # an unreadable annotation is an error whatever becomes of its image, unless that is late
    classified = reasons.select("path", "image_path", F.coalesce("labels", F.array()).alias("labels"), F.when(
        F.col("reason") == "late_image", F.col("reason")).otherwise(F.coalesce("_json", "reason")).alias("reason"))
    ready = classified.where("reason is null")
    if ready.isEmpty():
        built = spark.createDataFrame([], "path string, status string")
    elif out_root is not None:
        scope = events.select(*LISTING_COLUMNS).unionByName(reader(ready.select("image_path")).select(*LISTING_COLUMNS))
        built = build(scope, out_root, paths_filter=ready.select("path"))[0].select("path", "status")
    else:
        decoded = image_status(reader(ready.select("image_path"))).select("image_path", "decodes")
        built = ready.join(decoded, "image_path", "left").select(
            "path", F.when(F.col("decodes"), "ok").otherwise("error").alias("status"))
    done = classified.join(built, "path", "left").withColumn("status", F.coalesce(
        "status", F.when(F.col("reason") == "late_image", F.col("reason")).otherwise("error")))
    done.select("path", "status", F.when(F.col("status") == "ok", F.size("labels")).otherwise(0).cast("int").alias("boxes")) \
        .write.mode("overwrite").parquet(f"{state}/annotations/batch={batch_id}")


def _run(spark: SparkSession, source: str, checkpoint: str, out_root: str | None,
         max_files: int | None, listing: str | None) -> str:
    ship_package(spark)
    state = f"{checkpoint.rstrip('/')}/state"
    files, reader = _source(spark, source, max_files, listing)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _record_batch(batch, batch_id, reader, state, out_root)

    query = (_events(files).writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/source")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def final_outcomes(spark: SparkSession, state: str) -> DataFrame:
    """``path, status, boxes`` of every annotation seen, by the last that was heard of it."""
    seen = spark.read.schema("path string, status string, boxes int, batch bigint").parquet(f"{state}/annotations")
    return (seen.groupBy("path").agg(F.max_by(F.struct("status", "boxes"), "batch").alias("last"))
            .select("path", "last.status", "last.boxes"))


def stream_samples(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, listing: str | None = None
                   ) -> DataFrame:
    """Processes all files available in ``source``, then returns one row per annotation file:
    path, status ('ok', 'error' or 'late_image') and boxes. Rerunning with the same checkpoint
    processes only files that arrived since."""
    state = _run(spark, source, checkpoint, out_root, max_files_per_trigger, listing)
    return final_outcomes(spark, state)


def stream_run_summary(spark: SparkSession, source: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, listing: str | None = None
                       ) -> DataFrame:
    """Running totals of the streamed build (planned, succeeded, failed, late), one row; the
    totals live in the checkpointed state, so a restart continues them."""
    state = _run(spark, source, checkpoint, None, max_files_per_trigger, listing)
    o = final_outcomes(spark, state)
    return o.agg(F.count(F.lit(1)).alias("planned"),
                 F.count_if(F.col("status") == "ok").alias("succeeded"),
                 F.count_if(F.col("status") == "error").alias("failed"),
                 F.count_if(F.col("status") == "late_image").alias("late"))
