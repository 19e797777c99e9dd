"""From raw documents to training sequences: language, duplicates, near duplicates, benchmark passages, packing.

Each stage takes ``(spark, docs, source_dir)`` and returns what the next one reads. All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.llm.decontamination import benchmark_spans, is_contaminated
from comanda.llm.exact_dedup import drop_duplicates
from comanda.llm.language_id import UNKNOWN, has_letter, identify, read_pieces, train
from comanda.llm.near_duplicates import keep_one_of_each
from comanda.llm.packing import pack_sequences
from comanda.llm.pretokens import tokenizer_file
from comanda.sources.sinks import materialize


def in_a_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents written in a language, whichever it is; only those without any letter go.

    The labelled ones teach the model. Without any there is no language to tell, and every text with a letter stays.
    """
    model = train(docs, read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    if not model.languages:
        return docs.where(has_letter())
    return identify(docs, model).where(f"lang_pred <> '{UNKNOWN}'").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't give away benchmark items."""
    found = benchmark_spans(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048.

    Executors still hold memory from the stages before, so workers take less of their own here.
    """
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), known_pieces=250_000, block_bytes=1 << 19)


STAGES = [
    ("language", in_a_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", in_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
