"""Finds benchmark passages in documents with one Aho-Corasick automaton.

The automaton holds every window of consecutive benchmark words, normalised. Each
text is normalised once, byte for byte, so what is found maps back to offsets in
the original, and is scanned once whatever the number of windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

WINDOW = 10
#: Bytes of benchmark text in one automaton; a larger benchmark is scanned for in turns.
AUTOMATON_BYTES = 8_000_000

#: Digits and letters, A-Z in lower case, and all of a non-ASCII character stay; the rest is space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_FOUND = "doc_id long, n_words long, hits array<long>, items array<string>, spans array<struct<start:long,end:long>>"


def find_passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Which words of each document lie in an occurrence of a benchmark window.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids as text, sorted) and
    ``spans`` (character offsets of the passages found). A window is ``window``
    consecutive words of an item; a shorter item is one window. A null text has no
    words; an item without words is never found, one without an id is named ``null``.
    Repeated documents each get a row.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item_id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = -(-size // AUTOMATON_BYTES) or 1
    found = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                             F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for turn in range(turns):
        share = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        last = turn == turns - 1
        found = found.mapInArrow(_scanner([tuple(x) for x in share], window), _FOUND + ("" if last else ", text string"))
        found = found if last else stored(found, "passages").drop("n_words", "spans")
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.array_sort("items").alias("items"), "spans")


def _windows(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    owners: dict[str, set[str]] = defaultdict(set)
    for name, text in items:
        words = text.encode().translate(NORMAL).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for k in range(max(1, len(words) - window + 1) if words else 0):
            owners[f" {' '.join(words[k : k + window])} "].add(name)
    automaton = ahocorasick.Automaton()
    for passage, names in owners.items():
        automaton.add_word(passage, (passage.count(" ") - 1, tuple(names)))
    if owners:
        automaton.make_automaton()
    return automaton


def _scanner(items: list[tuple[str, str]], window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _windows(items, window)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            n_words, hits, names, spans = [], [], [], []
            for text, before, known in zip(texts, batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True):
                raw = text.as_py() or b""
                flat = raw.translate(NORMAL)
                words = flat.split()
                n_words.append(len(words))
                line = b" %b " % b" ".join(words)
                ends = list(automaton.iter(line.decode("latin-1"))) if len(automaton) and words else []
                own = set(known)
                if ends:
                    # the closing space of word k is space number k + 1 of the line
                    space = np.cumsum(np.frombuffer(line, np.uint8) == 32)
                    hit = np.zeros(len(words), bool)
                    hit[before] = True
                    for end, (length, who) in ends:
                        word = int(space[end]) - 1
                        hit[word - length : word] = True
                        own.update(who)
                    before = np.flatnonzero(hit).tolist()
                hits.append(before)
                names.append(sorted(own))
                spans.append(_spans(raw, flat, before) if before else [])
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string())),
                       pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("text")], names=["doc_id", "n_words", "hits", "items", "spans", "text"])

    return scan


def _spans(raw: bytes, flat: bytes, hits: list[int]) -> list[dict[str, int]]:
    """Character offsets in the original of the runs of hit words."""
    inside = np.concatenate([[False], np.frombuffer(flat, np.uint8) != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    words = np.array(hits)
    cuts = np.flatnonzero(np.diff(words) > 1)
    return [{"start": int(chars[starts[a]]), "end": int(chars[ends[b]])}
            for a, b in zip(words[np.append(0, cuts + 1)], words[np.append(cuts, len(words) - 1)], strict=True)]
