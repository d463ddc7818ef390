"""Corpus jobs: each reads the tables of one data folder and returns its full result.

Every job is a function ``(spark, data_folder) -> DataFrame``. Tables are Parquet files or folders
named ``<table>.parquet``.
"""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm import alignment, byte_bpe, fingerprints, lm_scoring, ngram_join, packing, periodic_runs, quality_rules, substring_dedup, token_counts, toxicity, url_filters, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _byte_bpe() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _byte_bpe())
    return packing.assign_sequences(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    bpe = _byte_bpe()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.with_token_ids(docs, bpe, lexicon=byte_bpe.share_lexicon(docs, bpe), decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and the current policy's verdict for every document."""
    base_failed = ~quality_rules.passes("base")
    first = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.rule_ledger(_table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), *first, base_failed.alias("base_failed"), quality_rules.passes().alias("kept"),
        "failed_rules", *[m for m in quality_rules.MEASURES if m not in first])


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next", "common_start")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages that occur elsewhere, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; one in seven is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lm_scoring.score_texts(_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; one in five is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.with_toxicity(docs, model, score="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document under the piece vocabulary read as a unigram tokenizer."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size()) if not pieces.is_control(i) and not pieces.is_unknown(i)]
    return token_counts.with_token_count(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The WARC metadata and conversion records of every web page."""
    return warc.derive_records(_table(spark, folder, "pages"), "page_id", "url", "html")


#: Rules for the pages' sites: host, path, verdict.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the host and path of its url."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in PAGE_RULES])))
    return url_filters.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def run_digests(docs: DataFrame) -> DataFrame:
    """Of every document the number of runs of repeating words, the longest run and digests of all runs and of the rest.

    Of equally long runs the first counts, and of those with the same start the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return periodic_runs.with_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), longest.alias("longest")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer line up in every document, and how common their links are."""
    pair = alignment.TokenizerPair(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    return alignment.link_statistics(_table(spark, folder, "documents"), pair).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
