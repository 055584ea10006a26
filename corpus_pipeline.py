"""From raw documents to packed training sequences, stage by stage.

Every stage takes all documents that the one before it kept and writes what it
keeps as Parquet in the shared folder, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.jaccard_join import one_of_each_group
from costlens.llm.mixing import mixed_documents
from costlens.llm.packing import pack_documents
from costlens.llm.personal_data import masked
from costlens.llm.quality_classifier import good_documents
from costlens.llm.queries import toxicity_domains
from costlens.llm.storage import stored


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs, width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    out = masked(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix asks for them: plain prose stays, toxic text goes."""
    labelled = toxicity_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mixed_documents(docs, labelled, {"plain": 1.0, "toxic": 0.0}, drawn=False)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, as pieces of documents."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("quality classifier", reject_poor),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("domain mix", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
