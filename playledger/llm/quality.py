"""Quality rules per document and per host, in DataFrame functions only.

Every document gets counts over its whole text and fails the base rules when it
is very short or mostly repeats itself. Failures are then added up by host. A
host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, so a host with few documents is not judged on one
bad page. Documents of a host whose shrunk rate is high must also meet stricter
limits; clean documents of such a host stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Shrunk share of failing documents from which a host's documents meet the stricter limits.
HOST_LIMIT = 0.5
#: The stricter limits, in percent of the words or lines of a document.
STRICT_REPEATED_PERCENT = 10
STRICT_SYMBOL_PERCENT = 30
STRICT_LINE_PERCENT = 30
#: Bounds of the prior's weight in documents, for hosts that are all alike or all different.
PRIOR_WEIGHT = (2.0, 1000.0)


def _windows(hashes: Column) -> Column:
    """Hash of each run of WINDOW words."""
    n = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    return F.transform(F.slice(hashes, F.lit(1), n),
                       lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, WINDOW))))


def text_signals(docs: DataFrame) -> DataFrame:
    """doc_id, source and the counts of each whole text; a null text has none.

    Repeated words are those covered by a window that occurs twice or more in the
    text. Only texts with such a window sort their windows; the covered words then
    follow from the gaps between window positions.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(F.col("_text"), "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select("doc_id", "source", text.alias("_text"))
    rows = rows.select("doc_id", "source", F.array_remove(F.split("_text", SPACES, -1), "").alias("_words"),
                       lines.alias("_lines"), F.regexp_count("_text", F.lit(SYMBOLS)).alias("n_symbols"),
                       F.size(F.split("_text", "\n", -1)).alias("_all_lines"))
    rows = rows.select(
        "doc_id", "source", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"))
    rows = rows.withColumn("_windows", _windows(F.col("_hashes"))).drop("_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(repeats, placed)).drop("_windows")
    p = F.col("_placed")
    again = F.filter(p, lambda x, i: (
        F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))))
    rows = rows.withColumn("_at", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("_placed")
    at = F.col("_at")
    covered = F.transform(at, lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
    n = F.aggregate(covered, F.lit(0), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", F.coalesce(n, F.lit(0)).cast("long")).drop("_at")


def host_rates(signals: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the fitted prior.

    The prior's mean is the failure rate of all documents and its weight comes from
    the spread of the hosts' own rates (method of moments). The two figures are the
    only values that pass through the driver.
    """
    hosts = (signals.where(F.col("source").isNotNull()).groupBy("source")
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    found = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(rate).alias("spread"),
                      F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = found["mean"] or 0.0
    within = mean * (1 - mean)
    between = max((found["spread"] or 0.0) - within * (found["noise"] or 0.0), 1e-9)
    weight = min(max(within / between - 1, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1])
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("host_rate", shrunk)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Signals, ``base_failed`` and ``kept`` per document.

    Documents without a source are judged by the base rules alone. Repeated rows
    are judged one by one; an empty table gives no rows. Columns other than doc_id,
    text and source are ignored.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    signals = materialize(text_signals(docs).withColumn("base_failed", failed), "quality")
    strict = ((100 * F.col("n_repeat_words") > STRICT_REPEATED_PERCENT * F.col("n_words"))
              | (100 * F.col("n_symbols") > STRICT_SYMBOL_PERCENT * F.col("n_words"))
              | (100 * F.col("n_dup_lines") > STRICT_LINE_PERCENT * F.col("n_lines")))
    rates = host_rates(signals).select("source", "host_rate")
    bad_host = F.coalesce(F.col("host_rate") >= HOST_LIMIT, F.lit(False))
    return (signals.join(rates, "source", "left")
            .withColumn("kept", ~F.col("base_failed") & ~(bad_host & strict))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "source", "host_rate"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    rejected = materialize(judge_documents(docs).where("not kept").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document of the corpus."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
