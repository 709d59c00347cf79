"""Token counts of the fields and sections of documents, from one encoding of the whole.

Encoding parts on their own gives other tokens than the model will see. Here a
document is encoded once; its tokens' spans are then joined with the spans of its
sections, both in order. A token that crosses a boundary goes to one section by a
stated rule, so the counts add up to the document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""
#: White space long enough to exhaust the backtracking of ``PATTERN``.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+")
#: Where a token that crosses a boundary counts: the section of its first byte, its last, or most bytes (the earlier if equal).
RULES = ("first", "last", "most")

_RESULT = "doc_id long, field string, section long, start long, end long, n_tokens long"


def load_encoding(ranks: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level encoding from its rank file, and the bytes of each token."""
    with open(ranks, "rb") as file:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def encode_whole(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text; strings of special tokens in it are plain text.

    ``PATTERN`` parts white space before its last character if a word follows. Long white
    space is cut there beforehand, which changes no token.
    """
    cuts = [0, *(gap.end() - 1 for gap in LONG_GAP.finditer(text) if gap.end() < len(text)), len(text)]
    parts = [encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens, given where each ends, count for each stretch between ``bounds``."""
    starts = np.concatenate([[0], ends[:-1]])
    first, last = (np.searchsorted(bounds, x, side="right") - 1 for x in (starts, ends - 1))
    owner = first if rule == "first" else last
    if rule == "most":
        owner = first.copy()
        for k in np.flatnonzero(last > first):
            cuts = np.clip(bounds[first[k] : last[k] + 2], starts[k], ends[k])
            owner[k] += int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(bounds) - 1)


def count_tokens(documents: DataFrame, ranks: str, fields: tuple[str, ...] = ("text",), doc_id: str = "doc_id", rule: str = "first") -> DataFrame:
    """Tokens of each section of each field, where the fields joined by line breaks are one document.

    Sections are lines, with the line break at their end. Returns ``doc_id``,
    ``field``, ``section`` (from 0 in its field), ``start`` and ``end`` (characters
    in the field), ``n_tokens``. The break that joins two fields counts as the end of
    the earlier one's last section. An empty or null field has one section, which
    has no token of its own. Repeated rows are documents of their own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = load_encoding(ranks)
        for batch in batches:
            columns = [batch.column(k + 1).to_pylist() for k in range(len(fields))]
            for low in range(0, batch.num_rows, 500):
                out: list[list[np.ndarray]] = [[] for _ in range(6)]
                for row, texts in enumerate(zip(*(c[low : low + 500] for c in columns), strict=True), low):
                    parts = [t or "" for t in texts]
                    whole = "\n".join(parts)
                    raw = np.frombuffer(whole.encode(), np.uint8)
                    ends = np.cumsum(sizes[encode_whole(encoding, whole)])
                    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                    breaks = np.flatnonzero(raw == 10) + 1
                    edge = 0
                    cuts, owner = [], []
                    for k, part in enumerate(parts):  # a field begins a section, and so does each line break before its last byte
                        size = len(part.encode())
                        inner = breaks[(breaks > edge) & (breaks < edge + size)]
                        cuts.append(np.concatenate([[edge], inner]))
                        owner.append(np.full(len(inner) + 1, k))
                        edge += size + 1
                    starts, field = np.concatenate(cuts), np.concatenate(owner)
                    bounds = np.append(starts, len(raw))
                    n = attribute(ends, bounds, rule) if len(ends) else np.zeros(len(starts), np.int64)
                    heads = np.searchsorted(field, np.arange(len(parts)))
                    base = chars[starts[heads]][field]
                    stop = np.array([len(p) for p in parts])[field]
                    for column, values in zip(out, (np.full(len(starts), row), field, np.arange(len(starts)) - heads[field], chars[starts] - base,
                                                    np.minimum(chars[bounds[1:]] - base, stop), n), strict=True):
                        column.append(values)
                row, field, section, start, end, n = (np.concatenate(c) for c in out)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row)), pa.array(fields, pa.string()).take(pa.array(field)),
                    *(pa.array(x, pa.int64()) for x in (section, start, end, n))], names=["doc_id", "field", "section", "start", "end", "n_tokens"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), *(F.col(f).cast("string").alias(f"_{k}") for k, f in enumerate(fields))).mapInArrow(count, _RESULT)
