"""Packs tokenized documents into training sequences along a Hilbert curve.

A document's vector is the mean of random directions that its token ids hash to, so
documents with like vocabulary lie near each other. A Hilbert curve through these
few dimensions gives each document one key. Documents are range-sorted by it, and
each range is one stream of tokens that is cut every ``length`` tokens: neighbours
on the curve share sequences, and only the last sequence of a range needs padding.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shopstream.llm import arrays
from shopstream.llm.tables import stored

LENGTH = 4096
END_ID = 2
#: Tokens of one range of the curve; its last sequence alone is padded.
RANGE_TOKENS = 2_000_000
DIMENSIONS, BITS = 3, 10
#: Words whose ids an encoder remembers before it forgets all but the most frequent third.
REMEMBERED = 240_000


class _Numbered(dict):
    """Numbers keys in the order of their first use and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class _Ids:
    """Runs of ids, looked up by number."""

    def __init__(self) -> None:
        self.flat, self.starts, self.sizes = (np.zeros(1 << 16, np.int32) for _ in range(3))
        self.used = self.count = 0

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        while self.used + len(flat) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while self.count + len(sizes) > len(self.sizes):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        self.flat[self.used : self.used + len(flat)] = flat
        self.starts[self.count : self.count + len(sizes)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[self.count : self.count + len(sizes)] = sizes
        self.used, self.count = self.used + len(flat), self.count + len(sizes)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes, dtype=np.int64)
        return self.flat[np.repeat(self.starts[numbers] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


def _byte_letters() -> np.ndarray:
    """The UTF-16 letter that stands for each byte in a byte-level vocabulary; a space stays, as it parts words."""
    letters = np.arange(256, dtype="<u2")
    hidden = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
    letters[hidden] = 256 + np.arange(len(hidden))
    letters[32] = 32
    return letters


_BYTE_LETTERS = _byte_letters()


class WordEncoder:
    """The ids that a tokenizer file gives whole texts, with each distinct word encoded once.

    For files of BPE with word ends that lower-case their input and part it at white
    space; there, what surrounds a word doesn't change its ids.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not spec["model"]["end_of_word_suffix"]:
            raise ValueError(f"{path} isn't a lower-case BPE with word ends")
        self.split = regex.compile(split["pattern"]["Regex"] + "| ")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.whole = Tokenizer.from_file(path)
        self.pieces = Tokenizer(self.whole.model)
        self.pieces.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.closes = np.zeros(max(self.whole.get_vocab().values()) + 1, bool)
        suffix = spec["model"]["end_of_word_suffix"]
        self.closes[[i for t, i in self.whole.get_vocab().items() if t.endswith(suffix)]] = True
        self._clear()
        self.seen = np.zeros(0, np.int64)

    def _clear(self) -> None:
        self.words, self.parts, self.word_ids, self.part_ids = _Numbered(), _Numbered(), _Ids(), _Ids()
        self.parts[" "] = 0  # the gap between words, which has no ids
        self.part_ids.add(np.zeros(0, np.int32), np.zeros(1, np.int32))

    def _forget(self) -> None:
        kept = np.sort(self.seen.argsort()[-REMEMBERED // 3 :])
        words, ids = list(self.words), self.word_ids.take(kept)
        self._clear()
        self.words.update(zip(map(words.__getitem__, kept.tolist()), range(len(kept))))
        self.word_ids.add(*ids)
        self.seen = self.seen[kept] // 2  # so that words of former texts give way in time

    def _learn(self) -> None:
        new, self.words.new = self.words.new, []
        if not new:
            return
        # a capital sigma is lowered without regard to its place in the word
        plain = unicodedata.normalize("NFC", " ".join(new)).replace("Σ", "σ").lower()
        rare = [k for k, word in enumerate(new) if self.special.search(word)] if self.special.search(" ".join(new)) else []
        numbers = np.fromiter(map(self.parts.__getitem__, self.split.findall(plain)), np.int64)
        parts, self.parts.new = self.parts.new, []
        for k in range(0, len(parts), 200):
            letters = _BYTE_LETTERS[np.frombuffer(" ".join(parts[k : k + 200]).encode(), np.uint8)].tobytes().decode("utf-16-le")
            (found,) = self.pieces.encode_batch_fast([letters], add_special_tokens=False)
            flat = np.array(found.ids, np.int32)
            ends = np.flatnonzero(self.closes[flat]) + 1
            self.part_ids.add(flat, np.diff(ends, prepend=0))
        flat, sizes = self.part_ids.take(numbers)
        bounds = np.concatenate([[0], np.cumsum(sizes)[numbers == 0], [len(flat)]])
        for k in rare:  # words that hold the text of a special token
            own = self.whole.encode(new[k], add_special_tokens=False).ids
            flat = np.concatenate([flat[: bounds[k]], np.array(own, np.int32), flat[bounds[k + 1] :]])
            bounds[k + 1 :] += len(own) - (bounds[k + 1] - bounds[k])
        self.word_ids.add(flat, np.diff(bounds))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if len(self.words) > REMEMBERED:
            self._forget()
        numbers = [np.fromiter(map(self.words.__getitem__, text.replace("\n", " ").split(" ")), np.int64) for text in texts]
        self._learn()
        every = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        uses = np.bincount(every, minlength=len(self.words))
        uses[: len(self.seen)] += self.seen
        self.seen = uses
        flat, sizes = self.word_ids.take(every)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, numbers)])]
        return flat, np.diff(ends)


_encoders: dict[str, WordEncoder] = {}


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of coordinates below ``2 ** bits``."""
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):  # turn and mirror each sub-cube into the first one's pose
        low = (1 << bit) - 1
        for k in range(len(x)):
            flip = (x[k] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[k] = x[k] ^ swap if k else x[0]
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def pack_documents(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is that
    one id. Returns ``doc_id``, ``start`` and ``length`` of the piece in its
    document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` as little-endian 32-bit numbers. Sequence ids are unique but have gaps.
    Repeated rows are documents of their own. ``tokenizer`` is a file's path that
    every executor can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        ways = np.random.default_rng(7).standard_normal((len(encoder.closes), DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for rows, _, _ in arrays.pieces(batch):
                flat, sizes = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                ends = np.cumsum(sizes)
                vectors = np.zeros((len(sizes), DIMENSIONS))
                if len(flat):
                    vectors[sizes > 0] = np.add.reduceat(ways[flat], (ends - sizes)[sizes > 0], axis=0) / sizes[sizes > 0, None]
                cells = ((np.tanh(3 * vectors) + 1) / 2 * (2**BITS - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(hilbert_keys(cells, BITS)), pa.array(sizes + 1),
                    pa.array([flat[b - n : b].astype("<u2" if len(encoder.closes) <= 1 << 16 else "<u4").tobytes() for b, n in zip(ends, sizes, strict=True)], pa.binary()),
                ], names=["doc_id", "curve", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            out: list[tuple] = []
            for name, n, held in zip(batch.column("doc_id").to_pylist(), batch.column("doc_tokens").to_pylist(), batch.column("ids"), strict=True):
                raw = held.as_py()
                ids = np.append(np.frombuffer(raw, "<u2" if len(raw) == 2 * (n - 1) else "<u4"), end_id).astype("<u4")
                start = 0
                while start < n:
                    size = min(n - start, length - offset)
                    out.append((name, start, size, n, sequence, offset, ids[start : start + size].tobytes()))
                    start, offset = start + size, offset + size
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds],
                                             names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    encoded = stored(rows.mapInArrow(encode, "doc_id long, curve long, doc_tokens long, ids binary"), "token-ids")
    ranges = (encoded.agg(F.sum("doc_tokens")).first()[0] or 0) // RANGE_TOKENS + 1
    return encoded.repartitionByRange(ranges, "curve", "doc_id").sortWithinPartitions("curve", "doc_id").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
