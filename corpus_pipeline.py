"""Preparing a training corpus: documents of known languages, without copies, repeats or benchmark text, mixed.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; ``run`` applies them in order.
``folder`` holds the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlog.llm.decontamination import with_leaks
from slotlog.llm.frames import free_name
from slotlog.llm.language_id import UNDETERMINED, fit_language_model, language_of
from slotlog.llm.mixing import mix_sources, repetition_rates, source_sizes, tempered_weights
from slotlog.llm.passages import cut_repeats, whole_characters
from slotlog.llm.simhash import near_duplicate_groups

# A text that the best language model codes no shorter than its own bytes is in none of its languages.
MOST_BITS_PER_BYTE = 8.0


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with text in a learned language, ``lang`` being the language found.

    Documents without text go. Where no row has a language to learn from, all stay as they are.
    """
    name, model = free_name(docs, "found"), fit_language_model(docs)
    if not model.languages:
        return docs
    found = docs.withColumn(name, language_of(model, "text"))
    kept = found.where((F.col(f"{name}.lang") != UNDETERMINED) & (F.col(f"{name}.bits_per_byte") <= MOST_BITS_PER_BYTE))
    return kept.withColumn("lang", F.col(f"{name}.lang")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Different texts may share an id or have none: among these a hash of the text decides, so a group
    always keeps one document and no other text is lost. Null ids come last.
    """
    name = free_name(docs, "place")
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("hash"))
    placed = docs.withColumn(name, place)
    groups = near_duplicate_groups(placed, doc_id=name)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    return placed.join(first, name).dropDuplicates([name]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; ``n_chars`` counts what is left.

    A character that is cut in two at the edge of a passage goes as a whole. Null texts stay null.
    """
    cut = cut_repeats(docs)
    text = F.when(F.col("cut.n_removed") > 0, whole_characters("cut.kept"))
    changed = cut.withColumn("text", F.coalesce(text, "text"))
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    name = free_name(docs, "leaks")
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return with_leaks(docs, benchmark, leaks=name).where(F.size(name) == 0).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated and shuffled so that small sources count for more than their size."""
    sizes = source_sizes(docs)
    return mix_sources(docs, repetition_rates(sizes, tempered_weights(sizes)))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark_leaks", without_benchmark),
    ("source_mixture", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, folder)
    return docs
