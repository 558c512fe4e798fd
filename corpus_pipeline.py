"""Turn raw documents into a training mix: clean, distinct, free of benchmarks and secrets, and balanced.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last adds what the mix takes of each. ``run``
writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.llm import decontamination, mixing, secrets, simhash, toxicity
from optrisk.llm.tables import read_table, written


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.add_toxicity(docs, model)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passages of benchmark items cut out of their texts."""
    blocks = decontamination.benchmark_blocks(read_table(spark, data_dir, "benchmark"))
    return _measured(decontamination.remove_contamination(docs, blocks))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return _measured(secrets.mask_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes at least once, with their ``size``, ``source_size``, ``target`` and ``taken`` words.

    These replace columns of the same names.
    """
    # Ids may be null or shared, so each row has a number; it is written, since another run could number them differently.
    numbered = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    texts = numbered.select("row", "doc.doc_id", "doc.source", "doc.text")
    mix = mixing.mix_sources(texts, row="row").where("taken > 0").drop("doc_id", "source")
    # The mix names most documents, so it grows with them and is merged, never broadcast.
    joined = numbered.join(written(mix, "taken").hint("merge"), "row")
    figures = [c for c in mix.columns if c != "row"]
    return joined.select(*(F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in figures), *figures)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
