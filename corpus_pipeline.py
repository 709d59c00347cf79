"""Cleans a document table stage by stage and packs what stays into training sequences.

Stages: documents in no known language go; of equal texts and then of near
duplicates one stays; documents that repeat benchmark passages go; the rest is
packed. A document is told by ``doc_id``: rows without one can't be matched with a
finding and pass every filter, and rows that repeat one stay or go together, except
that exact copies of a whole document are always reduced to one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontaminate, exact_dedup, jaccard_join, language_id, packing
from shopstream.llm.queries import default_tokenizer
from shopstream.llm.tables import read, stored
from shopstream.session import work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``.

    These are written first: Spark then knows their size before it plans the join,
    and broadcasts a short list instead of shuffling every text.
    """
    rejected = stored(rejected.select("doc_id").distinct(), "corpus-rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters that fit a labelled language; all of them if none is labelled."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return _without(docs, language_id.identify(docs, model).where((F.col("lang_pred") == "und") | (F.col("fit") < language_id.FOREIGN)))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id."""
    index = exact_dedup.open_index(spark, work_dir(spark, "digest-index"))
    found = stored(exact_dedup.deduplicate(docs, index, "corpus").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept")), "corpus-equal-texts")
    repeated = stored(found.where("kept and n > 1").select("doc_id"), "corpus-repeated")
    once = _without(docs, found.where("not kept or n > 1"))
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most shingles, directly or through others, the smallest id."""
    return _without(docs, jaccard_join.jaccard_groups(docs).where("doc_id <> component_id"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return _without(docs, decontaminate.find_passages(docs, read(spark, sf_dir, "benchmark")).where("n_hit > 0"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of 4,096."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("language ID", in_a_known_language),
    ("exact dedup", one_of_equal_texts),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
