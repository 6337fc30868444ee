"""The corpus operators applied to whole tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlog.llm.byte_pairs import BytePairs, read_ranks
from slotlog.llm.centroids import cluster_vectors
from slotlog.llm.collocations import collocations
from slotlog.llm.decontamination import with_leaks
from slotlog.llm.frames import materialised
from slotlog.llm.language_id import fit_language_model, language_of
from slotlog.llm.license_scan import license_matches
from slotlog.llm.mixing import mix_sources, repetition_rates, source_sizes, tempered_weights
from slotlog.llm.passages import cut_repeats
from slotlog.llm.quality import quality_verdicts, text_measures
from slotlog.llm.simhash import near_duplicate_groups
from slotlog.llm.toxicity import fit_toxicity_model, toxicity_of


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _fold(parts: int) -> Column:
    """A document's part for held-out tests, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents; ``held_out`` marks the rest."""
    docs = _read(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = _fold(5) == 0
    model = fit_toxicity_model(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model, "text").alias("found"))
    toxic = (F.col("found.score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "found.score", toxic, "found.spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and its share found."""
    docs = with_leaks(_read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    return docs.select("doc_id", F.inline("leaks"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that small sources count for more than their size."""
    docs = _read(spark, folder, "documents")
    sizes = source_sizes(docs)
    return mix_sources(docs, repetition_rates(sizes, tempered_weights(sizes)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes and more that occur again."""
    docs = cut_repeats(_read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    groups = near_duplicate_groups(_read(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_matches(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, whether it fails the basic limits, and the verdict of the rules."""
    verdicts = quality_verdicts(text_measures(_read(spark, folder, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "quality",
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and squared distance to its centroid, with the sums over clusters and over all."""
    found, centroids = cluster_vectors(_read(spark, folder, "embeddings"), "vec_id", "embedding")
    found = materialised(found)
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return found.select(
        "vec_id", "cluster", "distance",
        of_cluster([sums.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        of_cluster(digests).cast("string").alias("centroid_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    pairs = BytePairs(spark, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    coded = docs.select("doc_id", pairs.learn_common_words(docs).encode("text").alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(pairs.decode("ids"), 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words stand together more often than apart."""
    return collocations(_read(spark, folder, "documents"))
