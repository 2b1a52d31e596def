"""Structured Streaming jobs: the panel, the season mean and page extraction.

Each keeps its progress in a checkpoint folder and is safe to restart: the
source offsets and the sinks are committed together, so a restarted query
neither skips nor repeats input. No watermark is set, because lines captured
years after their season must still count; the state kept is one row per
key of the result (player-season, or league-season).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.plans.pages import season_page_rows
from panelkit.plans.panel_reports import usable_lines
from panelkit.sources.locations import path_exists, run_dir
from panelkit.streaming.sources import stream_table
from panelkit.streaming.store import PanelStore


def _run(writer, trigger_once: bool) -> None:
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()


def panel_stream(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Upsert each micro-batch of raw lines into a ``PanelStore`` at ``{out}/store``.

    The batch id is the version label, so a batch re-run after a failure is
    recognised and skipped.
    """
    store = PanelStore(spark, f"{out}/store")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.upsert_lines(batch, f"batch={batch_id}")

    _run(lines.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/checkpoint"), True)
    return store.current()


MEAN_UPDATE_SCHEMA = T.StructType([
    T.StructField("lg", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("per_sum", T.DoubleType()), T.StructField("lines", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def season_mean_stream(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Running mean efficiency rating per (league, season).

    A stateful streaming aggregate keeps the sum and count per key in the
    checkpoint; each micro-batch appends the keys it changed to
    ``{out}/updates`` (a replayed batch adds equal rows), and the result is the
    latest update per key.
    """
    used = usable_lines(lines)
    running = used.groupBy("lg", "season").agg(F.sum("per_value").alias("per_sum"),
                                                F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch has the same rows, so adding them again completes a half-written one and changes no other
        batch.select("lg", "season", "per_sum", "lines").write.mode("append").parquet(f"{out}/updates/batch={batch_id:010d}")

    _run(running.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", f"{out}/checkpoint"), True)
    return read_season_means(spark, out)


def read_season_means(spark: SparkSession, out: str) -> DataFrame:
    if not path_exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], "lg string, season string, mean_per double, lines bigint")
    updates = spark.read.schema(MEAN_UPDATE_SCHEMA).parquet(f"{out}/updates")
    latest = updates.groupBy("lg", "season").agg(F.max(F.struct("batch", "per_sum", "lines")).alias("__l"))
    return latest.select("lg", "season", (F.col("__l.per_sum") / F.col("__l.lines")).alias("mean_per"),
                         F.col("__l.lines").alias("lines"))


def page_stream_extract(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """Extract statistics rows from streamed captures into ``{out}/rows``.

    The Parquet file sink records committed files in its own log, so a
    restarted query appends each row exactly once.
    """
    rows = season_page_rows(pages)
    _run(rows.writeStream.format("parquet").option("path", f"{out}/rows")
         .option("checkpointLocation", f"{out}/checkpoint"), True)
    return spark.read.parquet(f"{out}/rows").select("page_id", "row_no", "lg", "season", "cells")


def run_panel_stream(spark: SparkSession, root: str) -> DataFrame:
    return panel_stream(spark, stream_table(spark, root, "stat_lines"), run_dir(spark, "panel-stream"))


def run_season_mean_stream(spark: SparkSession, root: str) -> DataFrame:
    return season_mean_stream(spark, stream_table(spark, root, "stat_lines"), run_dir(spark, "season-mean-stream"))


def run_page_stream_extract(spark: SparkSession, root: str) -> DataFrame:
    return page_stream_extract(spark, stream_table(spark, root, "web_pages"), run_dir(spark, "page-stream"))
