"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function ``(spark, docs, folder) -> DataFrame``. Its result is written as Parquet and
read again as the next stage's ``docs``, so a stage can be run again alone. All stages but the last
return documents with the columns they came with; the last returns where each piece of them lies in
the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm import byte_bpe, ngram_join, packing, quality_rules, substring_dedup, toxicity
from triagekit.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the current quality policy."""
    return quality_rules.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that are more likely clean than toxic, judged by the table ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(docs, labels, F.lit(True))
    score = "toxicity" + "_" * max(map(len, docs.columns))  # no column of the documents
    return toxicity.with_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that occur more than once out of the texts; the rest stays as it was written.

    Rows are told apart by key and text together, so a key that occurs twice keeps each row's own text.
    """
    row = F.xxhash64("doc_id", "text")
    cut = substring_dedup.remove_repeated_passages(docs.select(row.alias("row"), "text"), "row", as_written=True).where(
        "n_removed > 0").select("row", "kept").dropDuplicates(["row"])
    joined = docs.join(cut, row == F.col("row"), "left")
    changed = {"text": F.coalesce("kept", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("kept").isNotNull(), F.length("kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and places them in sequences of 2048 tokens."""
    bpe = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, bpe)
    return packing.assign_sequences(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("ngram_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
