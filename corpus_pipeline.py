"""From raw documents to token ids: the stages of the text pipeline, in order.

Each stage takes (spark, docs, data_dir) and returns documents with the columns they came
with; the last returns their ids. ``run`` stores every stage's result below the shared
checkpoint folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.llm.decontamination import drop_contaminated
from playledger.llm.near_duplicates import drop_near_duplicates
from playledger.llm.quality import drop_rejected
from playledger.llm.sentence_pieces import encode_documents, read_model
from playledger.llm.substrings import remove_repeats
from playledger.session import materialize

#: Shared shingles, in percent, from which one of two documents is dropped.
NEAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the document or host rules."""
    return drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_duplicates(docs, NEAR_PERCENT)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what remains."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("substring dedup", substring_dedup),
    ("benchmark decontamination", decontamination),
    ("sentencepiece encoding", sentence_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Documents with a null or empty text fail the quality rules and are dropped. An empty table
    gives no rows. Further columns pass through the stages unchanged, whatever their names,
    and are left out of the ids.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
