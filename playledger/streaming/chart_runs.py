"""Chart collection runs as a file stream into the chart fact, restart-safe."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import charts as C
from playledger.sources.store import path_exists, publish_in_order

FACT = "time_range string, kind string, position int, artist string, track string, snapshot_date date"


def land_chart_runs(docs: DataFrame, root: str) -> None:
    """Land chart documents (top_lists rows), one file per run, in the order the runs were fetched.

    All runs are written at once below a staging folder. The stream takes files oldest first,
    so their folders then move to their places one after another. Only run ids pass through
    the driver. A run that has landed is refused.
    """
    spark = docs.sparkSession
    runs = docs.groupBy("run_id").agg(F.min("fetched_at").alias("at")).orderBy("at", "run_id").collect()
    names = [quote(r["run_id"], safe="") for r in runs]
    numbers = spark.createDataFrame([(r["run_id"], i) for i, r in enumerate(runs)], "run_id string, no int")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    docs.join(numbers, "run_id").select(*docs.columns, "no").repartition("no").write.partitionBy("no").parquet(staging)
    publish_in_order(spark, [(f"{staging}/no={i}", f"{root}/{name}") for i, name in enumerate(names)])


def chart_doc_stream(spark: SparkSession, root: str, schema) -> DataFrame:
    """Landed chart documents, one run per micro-batch."""
    return (spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "*.parquet").parquet(root))


def read_positions(spark: SparkSession, fact_root: str) -> DataFrame:
    """The stored chart positions."""
    return spark.read.schema(FACT).parquet(fact_root)


def append_positions_batch(fact_root: str):
    """foreachBatch function: append chart positions not stored yet.

    Positions are keyed by (snapshot_date, range, kind, position); within the
    batch the first run of a date wins, and a stored position is never
    replaced, so replaying a batch appends nothing. The fact has a folder for each date, and
    only those of the batch's dates are read.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch is one run of a few short lists: one task, and no shuffle.
        rows = C.chart_positions(C.chart_rows(batch).coalesce(1)).drop("track_artist")
        dates = {r[0] for r in batch.select("collected_on").collect()}
        folders = [f"{fact_root}/snapshot_date={d}" for d in sorted(dates)]
        stored = [f for f in folders if path_exists(spark, f)]
        if stored:
            held = spark.read.schema(FACT).option("basePath", fact_root).parquet(*stored)
            key = ["snapshot_date", "time_range", "kind", "position"]
            rows = rows.join(held.select(*key), key, "left_anti")
        rows.write.mode("append").partitionBy("snapshot_date").parquet(fact_root)
    return run


def process_chart_runs(spark: SparkSession, root: str, schema, fact_root: str, checkpoint: str) -> None:
    """Append every run landed since the last call, with a checkpoint after each, then stop."""
    q = (chart_doc_stream(spark, root, schema).writeStream
         .foreachBatch(append_positions_batch(fact_root))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
