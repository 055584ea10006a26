"""Corpus jobs over the tables of a data folder, each as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.collocations import collocations
from costlens.llm.jaccard_join import jaccard_join
from costlens.llm.line_dedup import drop_repeated_lines
from costlens.llm.mixing import mixing_rates
from costlens.llm.packing import pack_documents
from costlens.llm.passage_dedup import passage_groups
from costlens.llm.personal_data import personal_data
from costlens.llm.quality_classifier import quality_scores
from costlens.llm.quality_rules import quality_rules
from costlens.llm.sharding import write_shards
from costlens.llm.storage import scratch_path
from costlens.llm.suffix_dedup import remove_repeats
from costlens.llm.token_alignment import align_tokens
from costlens.llm.vector_join import vector_groups


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality_rules(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the four main kinds, and all spans."""
    main = ("email", "ip", "card", "phone")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data(_table(spark, data_dir, "documents"))
    base = listed(F.filter("spans", lambda s: s["kind"].isin(*main)))
    return found.select("doc_id", *map(count, main), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in 40 shards of equal row counts, with the place of each."""
    placed = write_shards(_table(spark, data_dir, "documents"), scratch_path(spark, "shards"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 per cent."""
    return jaccard_join(_table(spark, data_dir, "documents"), width=3, percent=90)


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return vector_groups(_table(spark, data_dir, "embeddings"), cosine=0.9)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    return remove_repeats(_table(spark, data_dir, "documents"), length=400).drop("kept")


def near_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that near-repeat passages of 50 or more words, with those passages."""
    return passage_groups(_table(spark, data_dir, "documents"))


def toxicity_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic or plain."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "plain").alias("domain"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that 99 per cent of all tokens are plain prose."""
    labelled = toxicity_domains(_table(spark, data_dir, "labels"))
    return mixing_rates(_table(spark, data_dir, "documents"), labelled, {"plain": 0.99, "toxic": 0.01})


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations(_table(spark, data_dir, "documents"), least=100, best=2000)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokens(_table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without lines that three or more documents repeat."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents"), least_chars=20, least_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
