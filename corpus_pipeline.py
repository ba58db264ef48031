"""Turn a document table into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns what it keeps; all but the last return the columns of ``docs``.  ``run``
writes every step's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontamination, jaccard_join, line_dedup, packing, quality
from lodestar.llm.staging import stored
from lodestar.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = stored(quality.measure(docs), "pipeline-measures")
    return quality.judge(measured).filter("kept").select("row.*")


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats on many documents; the length column follows the text."""
    page = F.col("page").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        page = page.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return line_dedup.drop_boilerplate(docs, "source", "text").select(page.alias("page")).select("page.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the stored benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say which part of which document goes where in which training sequence."""
    return packing.pack_table(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_site_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
