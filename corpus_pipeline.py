"""From raw documents to packed training sequences.

Poor documents go first, then exact and near copies, so that the mix of
sources is weighed by what is worth learning from; the mix is then packed.
Each stage's result is written to the shared folder and read back, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.exact_dedup import drop_exact_duplicates
from rivulet.llm.line_quality import drop_poor_documents
from rivulet.llm.minhash import drop_near_duplicates
from rivulet.llm.mixing import take_mix
from rivulet.llm.packing import pack_documents
from rivulet.llm.queries import documents, vocabulary_path
from rivulet.llm.text import word_count
from rivulet.runtime import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their source repeats."""
    return drop_poor_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, word_count(F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs, vocabulary_path()).withColumnRenamed("id", "doc_id")


STAGES = [("quality", quality), ("exact", exact), ("near", near), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name)
    return docs
