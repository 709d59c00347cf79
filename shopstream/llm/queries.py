"""The corpus operators, each applied to the whole of its table under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontaminate, exact_dedup, hidden_markov, html_text, jaccard_join, language_id, packing, repeated_spans, sharding, token_alignment, token_counts, warc, whitening
from shopstream.llm.tables import read, stored
from shopstream.session import work_dir

SHARDS = 16


def _fold(folds: int) -> Column:
    """A document's fold, which its id alone decides."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.jaccard_groups(read(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat ten words in a row of a benchmark item."""
    found = decontaminate.find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(documents, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, by a new digest index."""
    index = exact_dedup.open_index(spark, work_dir(spark, "digest-index"))
    return exact_dedup.deduplicate(read(spark, root, "documents"), index, "first")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    documents = read(spark, root, "documents")
    model = language_id.train(documents.where(_fold(5) != 0))
    return language_id.identify(documents, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous", "fit")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    pieces = packing.pack_documents(read(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.extract_text(read(spark, root, "pages"))


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each line of each document takes."""
    return token_counts.count_tokens(read(spark, root, "documents"), default_tokenizer("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What comes back of each page from WARC archives written for the whole table."""
    path = work_dir(spark, "warc")
    index = warc.write_archives(read(spark, root, "pages"), path)
    read_back = F.col("payload").isNotNull()
    return warc.read_records(index, path).select(
        "page_id", F.when(read_back, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(read_back, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, learned from six sevenths of them."""
    documents = read(spark, root, "documents")
    held_out = _fold(7) == 2
    texts = documents.where(~held_out)
    counts = stored(hidden_markov.count_words(texts), "word-counts")
    scores = hidden_markov.score(documents, counts, hidden_markov.train(texts))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document."""
    found = token_alignment.align_tokens(
        read(spark, root, "documents"), default_tokenizer("byte_bpe_50k.tiktoken"), default_tokenizer("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the 32 main directions of all, with unit spread in each."""
    vectors = read(spark, root, "embeddings").select("vec_id", whitening.on_grid("embedding", 64, 1_000_000).alias("vector"))
    directions = F.arrays_zip(F.transform("whitened", lambda _, k: k + 1).alias("component"), "whitened", "explained")
    found = whitening.whiten(vectors).select("vec_id", "n", "deviation", "identity_error", F.inline(directions))
    return found.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages of 35 words that occur twice."""
    found = repeated_spans.remove_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
