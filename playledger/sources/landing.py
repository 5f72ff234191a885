"""Landing raw pages: one folder per run, one JSON document per page.

Pages are stored exactly as fetched (no parsing or validation, truncated bodies
included) as ``root/<run folder>/<page>.json``. A run may have any name: its folder is a
hash of it, and the names themselves stand in a list beside the folders (``_runs``). The
list is written first and a run's folder appears in one step, so a run has landed exactly
when its folder exists. A run that has landed is refused and nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playledger.session import many_folders
from playledger.sources.store import has_folder, path_exists, write_documents

_RUNS = "run_id string, run_date date, folder string"


class RunAlreadyLanded(FileExistsError):
    """Raised when runs are offered again; ``runs`` has their names."""

    def __init__(self, runs: list[str], root: str):
        self.runs = runs
        super().__init__(f"already landed in {root}: {', '.join(runs)}")


def _folder(run_id: str = "run_id"):
    return F.sha2(F.col(run_id), 256)


def run_names(spark: SparkSession, root: str) -> DataFrame:
    """The list of runs (run_id, run_date, folder); runs whose landing stopped may be in it."""
    if not path_exists(spark, f"{root}/_runs"):
        return spark.createDataFrame([], _RUNS)
    # A name is written again when a stopped landing is repeated.
    return spark.read.schema(_RUNS).parquet(f"{root}/_runs").groupBy("run_id", "folder").agg(
        F.max("run_date").alias("run_date"))


def landed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that have landed below ``root`` (run_id, run_date, folder)."""
    return run_names(spark, root).where(has_folder(spark, root, "folder"))


def land_pages(pages: DataFrame, root: str) -> None:
    """Store pages (run_id, run_date, page, body) as one document per distinct page.

    Fails without writing when any run of ``pages`` has landed before, naming all that
    have. Each page's copies are identical, so one copy is kept.
    """
    spark = pages.sparkSession
    runs = pages.groupBy("run_id").agg(F.min("run_date").alias("run_date")).withColumn("folder", _folder())
    again = runs.where(has_folder(spark, root, "folder")).select("run_id").orderBy("run_id").collect()
    if again:
        raise RunAlreadyLanded([r["run_id"] for r in again], root)
    runs.select("run_id", "run_date", "folder").write.mode("append").parquet(f"{root}/_runs")
    write_documents(pages.select(_folder().alias("folder"), F.format_string("%d.json", "page").alias("name"),
                                 F.col("body").alias("value")), root)


def documents(reader: DataFrameReader | DataStreamReader, folders: str | list[str]) -> DataFrame:
    """Every document below ``folders`` (``content``, ``_path``)."""
    return (reader.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").load(folders)
            .select("content", F.col("path").alias("_path")))


def parse_landed(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed documents (``content``, ``_path``) to (run_date, run_id, page, body)."""
    parts = F.split(F.col("_path"), "/")
    # Every document was stored with one newline after its text; remove exactly that.
    body = F.substring("content", F.lit(1), F.length("content") - 1).cast("string")
    return docs.select(
        F.element_at(parts, -2).alias("folder"),
        F.regexp_extract(F.element_at(parts, -1), r"^(-?[0-9]+)\.json$", 1).cast("int").alias("page"),
        body.alias("body")).join(F.broadcast(runs), "folder").select("run_date", "run_id", "page", "body")


def read_landed(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Landed documents (run_date, run_id, page, body): all runs, or the one of that name."""
    runs = landed_runs(spark, root)
    if run_id is not None:
        runs = runs.where(F.col("run_id") == F.lit(run_id))
        folders = [f"{root}/{r['folder']}" for r in runs.select("folder").collect()]
    else:
        folders = [] if runs.isEmpty() else [root]
    if not folders:
        return spark.createDataFrame([], "run_date date, run_id string, page int, body string")
    with many_folders(spark):
        return parse_landed(documents(spark.read, folders), runs)
