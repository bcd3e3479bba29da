"""Turn a folder of raw documents into packed training sequences.

The stages run in order, each on what the one before kept: toxic documents go, one document of each
group of near duplicates stays, passages of benchmark items are cut out, secrets are masked, and
the rest is tokenised and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordersync.llm.best_fit_packing import pack_best_fit, tokenized_pieces
from ordersync.llm.decontamination import remove_benchmark_passages
from ordersync.llm.near_duplicates import first_of_each_group
from ordersync.llm.secret_scan import reviewed_findings, without_secrets
from ordersync.llm.toxicity import model_of_labels, without_toxic
from ordersync.workspace import materialize, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the classifier, fitted to the labelled ones, doesn't find toxic."""
    return without_toxic(docs, model_of_labels(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: shingles of five words, similarity 0.8."""
    return first_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without passages of ten words or more from benchmark items."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with keys, tokens and passwords masked, as the reviews of earlier findings tell them apart."""
    return without_secrets(docs, reviewed_findings(spark, tables))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048: one row per piece, with its ids and place."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_best_fit(tokenized_pieces(docs, tokenizer_file, keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder; the results between them are kept as Parquet."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables), new_work_dir(spark, name.replace(" ", "-")))
    return STAGES[-1][1](spark, docs, tables)
