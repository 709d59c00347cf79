"""Aligns the tokens that two tokenizers make of the same text.

Both sequences cover the same bytes. Where a token of each ends at one byte, the text can
be cut for both. A common end near the middle of a stretch is found by bisection, then
both halves are searched the same way; a stretch without a common end inside is a group,
the smallest piece of text that both tokenizers can replace by whole tokens.

The tokens that end together at a cut are linked. One's bytes always end the other's, so
the two vocabularies bound how many pairs of ids can ever be linked: the table of their
counts in the corpus is small enough for every task, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import arrays
from shopstream.llm.tables import stored
from shopstream.llm.token_counts import encode_whole, load_encoding

#: Bytes and tokens that are worked on at once; a longer document is a piece of its own.
PIECE_BYTES, PIECE_TOKENS = 1 << 20, 1 << 18
#: Where a common end is sought first, counted from the middle.
NEAR = (0, 1, -1, 2, -2, 3, -3)

_ENCODED = "doc_id long, first binary, first_ends binary, second binary, second_ends binary"
_RESULT = "doc_id long, n_first long, n_second long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def common_ends(first: np.ndarray, second: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``first`` of the numbers that are in ``second`` too; both rise.

    ``known`` holds some of these places and -1, and bounds the first stretches.
    """
    def shared(places: np.ndarray) -> np.ndarray:
        found = np.searchsorted(second, first[places])
        return second[np.minimum(found, len(second) - 1)] == first[places]

    low, high, cuts = known[:-1] + 1, known[1:], [known[1:]]
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        for step in NEAR:
            rest = np.flatnonzero((cut < 0) & (middle + step >= low) & (middle + step < high))
            rest = rest[shared(middle[rest] + step)]
            cut[rest] = middle[rest] + step
        rest = np.flatnonzero((cut < 0) & (high - low > len(NEAR)))
        if len(rest):  # nothing near the middle: look at all ends of the stretch, and take the nearest
            owner = np.repeat(rest, (high - low)[rest])
            place = runs(low[rest], (high - low)[rest])
            hit = shared(place)
            owner, place = owner[hit], place[hit]
            order = np.lexsort((np.abs(place - middle[owner]), owner))
            owner, head = np.unique(owner[order], return_index=True)
            cut[owner] = place[order][head]
        halved = cut >= 0
        cuts.append(cut[halved])
        low, high = np.concatenate([low[halved], cut[halved] + 1]), np.concatenate([cut[halved], high[halved]])
        low, high = low[high > low], high[high > low]
    return np.sort(np.concatenate(cuts))


class PieceModel:
    """A sentencepiece model with the bytes that each of its ids stands for."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        held = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in zip(ids, self.model.id_to_piece(list(ids)), strict=True)]
        self.sizes = np.array([len(b) for b in held])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(held), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = self.model.encode(texts, num_threads=1)
        counts = np.array([len(f) for f in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), counts

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.flat[runs(self.starts[ids], self.sizes[ids])]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each of the stretches that ``counts`` divides them into."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[np.concatenate([[0], np.cumsum(counts)])])


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * np.int32(values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _encoded(documents: DataFrame, ranks: str, pieces: str, kind: str) -> DataFrame:
    """The ids of both tokenizers and, for each token, whether a group ends with it."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = load_encoding(ranks)
        model = PieceModel(pieces)
        for batch in batches:
            for rows, data, bounds in arrays.pieces(batch, size=PIECE_BYTES):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                own = [encode_whole(encoding, f" {t}") if t else np.zeros(0, np.uint32) for t in texts]
                first, n_first = np.concatenate(own).astype(np.int64), np.array([len(x) for x in own], np.int64)
                second, n_second = model.encode(texts)
                lengths = np.diff(bounds) + 1
                same = (lengths > 1) & (_sums(model.sizes[second], n_second) == lengths)
                text = np.insert(data, bounds[:-1], 32)[np.repeat(same, lengths)]
                wrong = model.bytes_of(second[np.repeat(same, n_second)]) != text
                same[same] = _sums(wrong, lengths[same]) == 0
                first, second = first[np.repeat(same, n_first)], second[np.repeat(same, n_second)]
                n_first, n_second = n_first * same, n_second * same
                ends, other = np.cumsum(sizes[first]), np.cumsum(model.sizes[second])
                cuts = common_ends(ends, other, np.concatenate([[-1], np.cumsum(n_first[same]) - 1])) if len(ends) else np.zeros(0, np.int64)
                first_ends, second_ends = np.zeros(len(first), np.uint8), np.zeros(len(second), np.uint8)
                first_ends[cuts], second_ends[np.searchsorted(other, ends[cuts])] = 1, 1
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), _binary(first.astype(kind), n_first), _binary(first_ends, n_first),
                    _binary(second.astype(kind), n_second), _binary(second_ends, n_second)],
                    names=["doc_id", "first", "first_ends", "second", "second_ends"])

    return documents.mapInArrow(encode, _ENCODED)


def _held(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column in a row, and how many each value holds."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data[int(offsets[0]) : int(offsets[-1])] if data else b"", kind)
    return values, np.diff(offsets).astype(np.int64) // values.itemsize


def _tokens(batch: pa.RecordBatch, kind: str) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    """Parts of a batch with each tokenizer's ids, the ends of groups among them and the tokens of each row."""
    sizes, row = np.cumsum(pc.binary_length(batch.column("first_ends")).to_numpy()), 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + PIECE_TOKENS, side="right")))
        part = batch.slice(row, end - row)
        yield part, tuple(x for side in ("first", "second") for x in (_held(part.column(side), kind)[0], *_held(part.column(f"{side}_ends"), "?")))
        row = end


def _links(first: np.ndarray, first_ends: np.ndarray, second: np.ndarray, second_ends: np.ndarray) -> np.ndarray:
    return first[first_ends].astype(np.int64) << 32 | second[second_ends]


def _pair_counts(encoded: DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair of ids in order, and how often it is linked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, (a, a_ends, _, b, b_ends, _) in _tokens(batch, kind):
                new, n = np.unique(_links(a, a_ends, b, b_ends), return_counts=True)
                every, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(every)).astype(np.int64)
                pairs = every
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    table = encoded.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, counts = table.column("pair").to_numpy(), table.column("n").to_numpy()
    order = pairs.argsort()
    return pairs[order], counts[order]


def align_tokens(documents: DataFrame, ranks: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups and links of the tokens that two tokenizers make of each text.

    ``ranks`` is the rank file of a byte-level encoding, which reads a space and the text;
    ``pieces`` is a sentencepiece model that puts this space there itself. Both must be
    readable by every executor. Strings of special tokens in a text are plain text. A text
    that is null or empty, or that the piece model changes, has no tokens.

    Returns per row ``doc_id``, the tokens of each tokenizer, groups, links, ``n_best`` (links
    whose pair is the second id's most frequent in the corpus, ties included), ``count_sum``
    (corpus counts of the pairs, over all links) and ``groups``: ``1,2|3;4|5,6`` are two
    groups, each with the first tokenizer's ids before the bar. Repeated rows count each.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = max(len(load_encoding(ranks)[1]), len(PieceModel(pieces).sizes))
    kind = "<u2" if size <= 1 << 16 else "<u4"
    encoded = stored(_encoded(rows, ranks, pieces, kind), "aligned-tokens")
    pairs, counts = _pair_counts(encoded, kind)
    partners = (pairs & 0xFFFFFFFF).astype(np.int64)
    best = np.zeros(int(partners.max(initial=0)) + 1, np.int64)
    np.maximum.at(best, partners, counts)
    table = documents.sparkSession.sparkContext.broadcast((pairs, counts, best))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        # every id with what may follow it: more ids, the other tokenizer's, the next group or nothing
        written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)])
        for batch in batches:
            for part, (a, a_ends, n_a, b, b_ends, n_b) in _tokens(batch, kind):
                links = _links(a, a_ends, b, b_ends)
                n = counts[np.searchsorted(pairs, links)] if len(links) else links
                groups = _sums(a_ends, n_a)
                # a group's ids of the first tokenizer stand before those of the second
                before_a = np.concatenate([[0], np.flatnonzero(b_ends) + 1])[np.cumsum(a_ends) - a_ends]
                before_b = np.concatenate([np.flatnonzero(a_ends) + 1, [0]])[np.cumsum(b_ends) - b_ends]
                closes = b_ends.astype(np.int64) * 2
                closes[np.cumsum(n_b)[n_b > 0] - 1] = 3
                order = np.empty(len(a) + len(b), np.int64)
                order[np.arange(len(a)) + before_a] = a.astype(np.int64) + a_ends.astype(np.int64) * size
                order[np.arange(len(b)) + before_b] = b.astype(np.int64) + closes * size
                offsets = pa.array(np.concatenate([[0], np.cumsum(n_a + n_b)]), pa.int32())
                text = pc.binary_join(pa.ListArray.from_arrays(offsets, written.take(pa.array(order))), "")
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(groups),
                    pa.array(_sums(n == best[links & 0xFFFFFFFF], groups)), pa.array(_sums(n, groups)), text],
                    names=["doc_id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return encoded.mapInArrow(describe, _RESULT)
