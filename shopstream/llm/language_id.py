"""Language identification with error-correcting output codes.

Every language has a codeword. For each of its bits, a binary classifier on hashed
byte trigrams tells the languages that have the bit from those that lack it. A text
gets the language whose codeword has the smallest loss over all bits, so that a few
wrong bits do no harm; when the runner-up is close the answer is flagged.

Some language is always the nearest, also for a text in none of them. So each text is
also measured against the trigrams of its language, on a scale that starts where the
poorest labelled texts are.

The classifiers are log odds of trigram frequencies, which one aggregation over all
labelled rows yields; a second one tells how well these rows fit. No sample is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import arrays

SLOTS = 1 << 16
#: Bits of a codeword when there are too many languages for every way to part them.
BITS = 31
#: Weight of the mean log odds of a text's trigrams against its loss.
SHARPNESS = 3.0
#: A lead over the runner-up, as a share of the score, under which an answer is flagged.
LEAD = 0.2
#: Typical trigrams that are added to each text's own: a few odd ones in a short text prove little.
PRIOR = 50
#: The share of a language's labelled texts that may fit worse than its zero of ``fit``.
POOREST = 0.01
#: A ``fit`` under which a text is in none of the languages: its trigrams are less likely by a factor of e ** 2 each.
FOREIGN = -2.0
#: Positions of text that are looked up at once.
STEP = 1 << 19

#: Lower-case letters and all bytes of non-ASCII characters; the rest is space.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)


class Model(NamedTuple):
    languages: list[str]
    #: Log odds of each trigram slot for each bit of the codewords.
    weights: np.ndarray
    #: For each language, the log share of each slot less that of its average trigram.
    shares: np.ndarray
    #: For each language, what all but the poorest labelled texts reach.
    reach: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language; any two rows differ in about half the places."""
    if not languages:
        return np.zeros((0, 0), np.float32)
    if languages <= 5:  # every way to part them in two, each once
        ways = [w for w in product([1, -1], repeat=languages) if w[0] == 1 and -1 in w]
        return np.array(ways, dtype=np.float32).reshape(-1, languages).T
    random = np.random.default_rng(languages)
    tries = [random.choice(np.array([-1, 1], np.float32), (languages, BITS)) for _ in range(200 if languages < 500 else 5)]
    return min(tries, key=lambda c: (c @ c.T - 2 * BITS * np.eye(languages)).max())


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of trigram slots, with the rows they belong to and where each begins.

    Trigrams across rows and within white space are in the slot ``SLOTS``.
    """
    letters = _LETTERS[data]
    across = np.unique(np.clip(np.concatenate([bounds[1:] - 1, bounds[1:] - 2]), 0, max(len(data) - 1, 0)))
    for low in range(0, len(data), STEP):
        part = letters[low : low + STEP + 2]
        part = np.pad(part, (0, min(STEP, len(data) - low) + 2 - len(part)), constant_values=32)
        grams = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        with np.errstate(over="ignore"):
            slots = (grams * np.uint32(2654435761)) >> np.uint32(16)
        slots[part[1:-1] == 32] = SLOTS  # a space between letters says nothing of either word
        a, b = np.searchsorted(across, [low, low + STEP])
        slots[across[a:b] - low] = SLOTS
        first = int(np.searchsorted(bounds, low, side="right")) - 1
        last = int(np.searchsorted(bounds, low + len(slots), side="left"))
        rows = np.arange(first, last)[np.diff(bounds[first : last + 1]) > 0]
        yield slots, rows, np.maximum(bounds[rows] - low, 0)


def _row_counts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row that isn't empty, and how often it has each trigram slot."""
    last, counts = -1, np.zeros(SLOTS, np.int64)
    for slots, own, starts in _trigrams(data, bounds):
        for row, a, b in zip(own.tolist(), starts, np.append(starts[1:], len(slots)), strict=True):
            part = np.bincount(slots[a:b], minlength=SLOTS + 1)[:SLOTS]
            if row != last and last >= 0:
                yield last, counts
            last, counts = row, counts + part if row == last else part
    if last >= 0:
        yield last, counts


def _reach(known: DataFrame, names: list[str], counts: np.ndarray, average: np.ndarray) -> np.ndarray:
    """How well the poorest texts of each language fit it, each measured without its own trigrams."""
    shared = known.sparkSession.sparkContext.broadcast(counts.astype(np.float32))
    place = {name: k for k, name in enumerate(names)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        totals = table.sum(axis=1, dtype=np.float64)
        for batch in batches:
            for rows, data, bounds in arrays.pieces(batch):
                langs = [place.get(name) for name in rows.column("lang").to_pylist()]
                found: list[tuple[str, float]] = []
                for row, own in _row_counts(data, bounds):
                    k, held = langs[row], np.flatnonzero(own)
                    if k is not None and len(held):
                        n, others = own.sum(), np.maximum(table[k, held] - own[held], 0)
                        log = np.log(others + 0.5) - np.log(max(totals[k] - n, 0) + 0.5 * SLOTS) - average[k]
                        found.append((names[k], float(own[held] @ log) / (n + PRIOR)))
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang", "fit"])

    fits = known.mapInArrow(measure, "lang string, fit double")
    found = {r.lang: r.fit for r in fits.groupBy("lang").agg(F.percentile_approx("fit", POOREST).alias("fit")).collect()}
    return np.array([found[name] for name in names])


def train(labelled: DataFrame, lang: str = "lang", text: str = "text") -> Model:
    """Languages, the classifiers for each bit of their codewords, and how well labelled texts fit.

    Rows without a language or text teach nothing. The result has ``SLOTS`` rows
    for each language however large the input is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, data, bounds in arrays.pieces(batch):
                names = rows.column("lang").to_pylist()
                for slots, own, starts in _trigrams(data, bounds):
                    for row, a, b in zip(own, starts, np.append(starts[1:], len(slots)), strict=True):
                        seen.setdefault(names[row], np.zeros(SLOTS + 1, np.int64))
                        np.add.at(seen[names[row]], slots[a:b], 1)
        for name, counts in seen.items():
            held = np.flatnonzero(counts[:SLOTS])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held, pa.int64()), pa.array(counts[held], pa.int64())], names=["lang", "slot", "n"])

    known = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).where("lang is not null and text is not null")
    table = known.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    counts = np.zeros((len(names), SLOTS))
    counts[np.searchsorted(names, table["lang"]), table["slot"]] = table["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(names))
    odds = [np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0)) for bit in code.T]
    weights = np.zeros((SLOTS + 1, len(odds)), np.float32)
    if odds:
        weights[:SLOTS] = np.stack(odds, axis=1)
    logs = np.log(shares)
    average = (counts * logs).sum(axis=1) / np.maximum(counts.sum(axis=1), 1)
    typical = np.zeros((len(names), SLOTS + 1), np.float32)
    typical[:, :SLOTS] = logs - average[:, None]
    return Model(names, weights, typical, _reach(known, names, counts, average) if names else np.zeros(0))


def identify(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` from 0 to 1, ``ambiguous`` and ``fit``, for each row.

    A text that is null or has no letter is ``und`` with score 0 and no fit. With one
    language known, every other text has it. ``fit`` is how much likelier the text's
    average trigram is in its language than in the poorest labelled texts, as a
    logarithm; under ``FOREIGN`` the text is in no known language, or in none at all.
    Repeated rows each get a row.
    """
    names, reach = model.languages, model.reach
    code = codewords(len(names))
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.shares))  # at most 8 MB, and 256 KB a language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shares = shared.value
        for batch in batches:
            for rows, data, bounds in arrays.pieces(batch):
                odds, n = np.zeros((rows.num_rows, table.shape[1])), np.zeros(rows.num_rows)
                for slots, own, starts in _trigrams(data, bounds):
                    if table.shape[1]:
                        odds[own] += np.add.reduceat(table[slots], starts, axis=0)
                    n[own] += np.add.reduceat((slots < SLOTS).astype(np.int64), starts)
                bits = SHARPNESS * odds / np.maximum(n, 1)[:, None]
                loss = np.logaddexp(0, -bits[:, None, :] * code).sum(axis=2) if len(names) else np.zeros((rows.num_rows, 1))
                chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
                chance /= chance.sum(axis=1, keepdims=True)
                best = chance.argmax(axis=1)
                ranked = np.sort(chance, axis=1)
                lead = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0)
                known = rows.column("lettered").to_numpy(zero_copy_only=False) & bool(names)
                fit = np.zeros(rows.num_rows)
                for slots, own, starts in _trigrams(data, bounds) if names else ():
                    lengths = np.diff(starts, append=len(slots))
                    fit[own] += np.add.reduceat(shares[np.repeat(best[own], lengths), slots], starts, dtype=np.float64)
                fit = fit / (n + PRIOR) - (reach[best] if names else 0)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([names[k] if ok else "und" for k, ok in zip(best, known, strict=True)], pa.string()),
                    pa.array(np.where(known, ranked[:, -1], 0.0)), pa.array(known & (lead < LEAD)), pa.array(fit, mask=~known),
                ], names=["doc_id", "lang_pred", "score", "ambiguous", "fit"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return rows.select("doc_id", "text", lettered).mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean, fit double")
