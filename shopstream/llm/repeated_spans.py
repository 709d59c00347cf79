"""Removes long passages that occur more than once, found in a compacted de Bruijn graph.

The edges of the graph are runs of words (k-mers), of which about one in eight is kept:
those whose least inner run lies at either end. A run's own words decide that, so equal
passages keep equal edges, and every window of the wanted length holds at least one.

Edges that occur once drop out. Where an edge always has the same neighbour, before and
behind, the two are joined into one path; what a path covers is the same text wherever it
occurs. Windows inside a path are therefore repeated. Only windows that reach over the end
of a path are read again at their place in the text and compared word for word by hash.

Texts are known by 95 bits of their hashes, so equal documents are one text in the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm import arrays
from shopstream.llm.tables import stored

WIDTH = 35

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_ONE = np.uint64(1)


def edge_words(width: int) -> tuple[int, int]:
    """Words of an edge and of its inner runs, so that each ``width`` words in a row hold an edge."""
    inner = max(1, width // 8)
    return (width + 1 + inner) // 2, inner


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` words in a row."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        powers = np.full(len(words), _FACTOR, np.uint64)
        powers[0] = _ONE
        back = np.full(len(words) - width + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
        back[0] = _ONE
        total = np.concatenate([[np.uint64(0)], np.add.accumulate(words * np.multiply.accumulate(powers))])
        return arrays.mix((total[width:] - total[:-width]) * np.multiply.accumulate(back))


def find_edges(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where edges start among the words of all rows, and each edge's hash; rows below ``width`` words have none."""
    size, inner = edge_words(width)
    hashes = run_hashes(words, size)
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    least = runs = run_hashes(words, inner)
    span, reach = 1, size - inner + 1
    while span < reach:  # least of ever more neighbours
        step = min(span, reach - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    kept = (least == runs[: len(least)]) | (least == runs[size - inner :])
    counts = np.diff(first)
    left = np.repeat(np.where(counts >= width, first[1:], 0), counts)[: len(hashes)]  # end of the row that a run starts in
    starts = np.flatnonzero(kept & (np.arange(len(hashes)) + size <= left))
    return starts, hashes[starts]


def _row_of(first: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(first, places, side="right") - 1


def _covered(first: np.ndarray, starts: pa.Array, sizes: np.ndarray | int, total: int) -> np.ndarray:
    """True for words within ``sizes`` words from any of the rows' ``starts``."""
    rows = np.repeat(first[:-1], starts.value_lengths().fill_null(0).to_numpy())
    begins = rows + starts.flatten().to_numpy()
    edges = np.bincount(begins, minlength=total + 1) - np.bincount(begins + sizes, minlength=total + 1)
    return np.cumsum(edges)[:total] > 0


def _texts(documents: DataFrame, text: str) -> DataFrame:
    """Every row with its text and what tells the text from others; null is empty."""
    held = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.select("*", held.alias("_text")).select(
        F.xxhash64("_text").alias("text_id"), F.shiftleft(F.crc32("_text").bitwiseAND(0x7FFFFFFF), 32).alias("check"), F.col("_text").alias("text"), "doc_id")


def _edges(texts: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrays.pieces(batch):
                words, first = arrays.word_hashes(data, bounds, letters=arrays.EXACT)
                starts, hashes = find_edges(words, first, width)
                row = _row_of(first, starts)
                place = rows.column("check").to_numpy()[row] + starts - first[row]
                yield pa.RecordBatch.from_arrays([rows.column("text_id").take(pa.array(row)), pa.array(place), pa.array(hashes.view(np.int64))],
                                                 names=["text_id", "place", "edge"])

    return texts.select("text_id", "check", "text").mapInArrow(find, "text_id long, place long, edge long")


def _repeated(rows: DataFrame, key: str, step: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once."""
    often = stored(rows.groupBy(key).count().where("count > 1").select(key), step)
    return rows.join(often, key, "left_semi")


def _paths(edges: DataFrame, size: int) -> DataFrame:
    """Where the unbranched paths of repeated edges lie: ``text_id``, ``check``, ``start`` and ``words``."""
    along = Window.partitionBy("text_id").orderBy("place")
    places = stored(_repeated(edges, "edge", "repeated-edges").distinct(), "edge-places")
    gap = F.lead("place").over(along) - F.col("place")
    behind = F.when(gap <= size, F.xxhash64(F.lead("edge").over(along), gap))
    gap = F.col("place") - F.lag("place").over(along)
    before = F.when(gap <= size, F.xxhash64(F.lag("edge").over(along), gap))
    linked = stored(places.select("*", F.coalesce(before, F.lit(0)).alias("before"), F.coalesce(behind, F.lit(0)).alias("behind")), "edge-links")
    sides = stored(linked.groupBy("edge").agg(
        *((F.min(side) == F.max(side)).alias(f"one_{side}") for side in ("before", "behind"))), "edge-sides")
    joined = linked.join(sides, "edge").select("text_id", "place", (F.col("one_before") & (F.col("before") != 0)).alias("one_before"), "one_behind")
    begins = ~(F.col("one_before") & F.coalesce(F.lag("one_behind").over(along), F.lit(False)))
    numbered = joined.select("text_id", "place", begins.cast("int").alias("begins")).withColumn("path", F.sum("begins").over(along))
    paths = numbered.groupBy("text_id", "path").agg(F.min("place").alias("place"), (F.max("place") - F.min("place") + size).alias("words"))
    return paths.select("text_id", *_parted("place"), F.col("words").cast("int").alias("words"))


def _parted(place: str) -> tuple:
    low = F.col(place).bitwiseAND(0xFFFFFFFF)
    return (F.col(place) - low).alias("check"), low.cast("int").alias("start")


def _by_text(spans: DataFrame) -> DataFrame:
    """One row per text with the starts and lengths of its spans."""
    return spans.groupBy("text_id", "check").agg(F.collect_list(F.struct("start", "words")).alias("spans")).select(
        "text_id", "check", F.col("spans.start").alias("starts"), F.col("spans.words").alias("sizes"))


def _windows_at_ends(texts: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """Windows that hold repeated edges only but lie within no path, by hash and place."""
    size, _ = edge_words(width)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrays.pieces(batch):
                words, first = arrays.word_hashes(data, bounds, letters=arrays.EXACT)
                hashes = run_hashes(words, width)
                if not len(hashes):
                    continue
                starts, sizes = rows.column("starts"), rows.column("sizes").flatten().to_numpy()
                edges, _ = find_edges(words, first, width)
                single = np.zeros(len(words) + 1, np.int64)
                single[edges[~_covered(first, starts, sizes - size + 1, len(words))[edges]] + 1] = 1
                single = np.cumsum(single)
                known = _covered(first, starts, np.maximum(sizes - width + 1, 0), len(words))[: len(hashes)]
                row = _row_of(first, np.arange(len(hashes)))
                own = np.arange(len(hashes)) + width <= first[row + 1]
                open_ = np.flatnonzero(own & ~known & (single[width - size + 1 :][: len(hashes)] == single[: len(hashes)]))
                row = row[open_]
                place = rows.column("check").to_numpy()[row] + open_ - first[row]
                yield pa.RecordBatch.from_arrays([rows.column("text_id").take(pa.array(row)), pa.array(place), pa.array(hashes[open_].view(np.int64))],
                                                 names=["text_id", "place", "window"])

    found = texts.join(_by_text(paths), ["text_id", "check"]).select("text_id", "check", "text", "starts", "sizes")
    return found.mapInArrow(read, "text_id long, place long, window long")


def remove_repeats(documents: DataFrame, width: int = WIDTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the passages of ``width`` words or more that occur elsewhere too.

    Words lie between white space and are compared as they are. A word goes if any
    ``width`` words in a row around it also start at another place, in this document or
    another; all occurrences go. Null is empty; texts below ``width`` words stay whole.
    Repeated rows are documents of their own, so both go. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words that stay, joined by single spaces.
    """
    texts = _texts(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("_given")), "_given")
    paths = stored(_paths(stored(_edges(texts, width), "edges"), edge_words(width)[0]), "edge-paths")
    windows = stored(_windows_at_ends(texts, paths, width), "open-windows")
    again = _repeated(windows, "window", "repeated-windows").select("text_id", *_parted("place"), F.lit(width).alias("words")).distinct()
    spans = stored(_by_text(paths.where(F.col("words") >= width).unionByName(again)), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in arrays.pieces(batch):
                inside, begins, first = arrays.find_words(data, bounds)
                gone = _covered(first, rows.column("starts"), rows.column("sizes").flatten().to_numpy(), len(begins))
                kept = np.zeros(len(data) + 1, bool)
                kept[:-1] = inside & ~np.repeat(np.append(False, gone), np.diff(np.concatenate([[0], begins, [len(data)]])))
                stays = np.flatnonzero(~gone)
                row = _row_of(first, stays)
                followed = stays[:-1][row[:-1] == row[1:]]  # words with another one to come in their text
                letters = np.append(np.cumsum(inside), 0)
                ends = begins[followed] + (letters[begins[followed + 1] - 1] - letters[begins[followed]] + 1)
                out = np.append(data, np.uint8(32))
                out[ends], kept[ends] = 32, True
                offsets = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
                words = np.diff(first)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(words), pa.array(removed),
                    pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(out[kept])])],
                    names=["doc_id", "n_words", "n_removed", "text"])

    return texts.join(spans, ["text_id", "check"], "left").select("doc_id", "text", "starts", "sizes").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")
