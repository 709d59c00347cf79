"""A hidden Markov language model trained on, and scoring, whole corpora.

A latent state emits the *class* of each word, its last letters, and the class emits
the word by its share of the class's training tokens. A text ends with an end token,
so the probabilities of all texts add up to one. Baum-Welch re-estimation adds up
expected counts over partitions, one pass over the training texts each; a text's
likelihood is exact, by the forward recursion with scaled state probabilities.

The word counts can be of any number. Scoring looks up the most frequent words,
most tokens of any text, in a table of fixed size that every task holds; the
remaining tokens are joined with the counts and summed by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import arrays
from shopstream.llm.tables import stored

CLASS_BITS = 13
STATES = 6
#: Passes over the whole training set, after a start found on a few texts.
PASSES = 2
START_TEXTS, START_PASSES = 400, 15
#: Words that have at least this share of all tokens are held by every task; so at
#: most ``1 / SHARE`` words, of 16 bytes each.
SHARE = 2.0**-20
#: Texts advanced together; their state probabilities take 24 bytes a token.
STRETCH_TOKENS = 4_000_000

#: The end token, in a class of its own.
END = np.uint64(1 << CLASS_BITS)
CLASSES = (1 << CLASS_BITS) + 1


class Model(NamedTuple):
    """Start, transition and emission probabilities; emission has a row per class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_ids(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit id for each word and each text's end, and the bounds of the texts.

    The lowest bits of an id are the word's class: a hash of its last four bytes, a
    shorter word's being the word itself.
    """
    words, first = arrays.word_hashes(data, bounds)
    inside = ~arrays.WHITE[data]
    after = np.append(inside[1:], False)
    edges = bounds[1:][bounds[1:] > 0] - 1
    after[edges] = False
    last = np.flatnonzero(inside & ~after)
    letters = arrays.LOWER[data]
    begins = np.append(True, ~inside[:-1]) if len(data) else np.zeros(0, bool)
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    tail, going = letters[last].astype(np.uint64), ~begins[last]
    for k in range(1, 4):
        tail = tail << np.uint64(8) | np.where(going, letters[last - k], 0).astype(np.uint64)
        going &= ~begins[last - k]
    with np.errstate(over="ignore"):
        kind = arrays.mix(tail) >> np.uint64(64 - CLASS_BITS)
    ids = words >> np.uint64(CLASS_BITS + 1) << np.uint64(CLASS_BITS + 1) | kind
    return np.insert(ids, first[1:], END), first + np.arange(len(first))


def classes(ids: np.ndarray) -> np.ndarray:
    return (ids & np.uint64((2 << CLASS_BITS) - 1)).astype(np.int64)


def _stretches(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of like length, longest first, with how many are still going at each step."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    ends = np.cumsum(sizes[order])
    low = 0
    while low < len(order):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + STRETCH_TOKENS)))
        part = order[low:high]
        yield part, len(part) - np.searchsorted(sizes[part][::-1], np.arange(sizes[part[0]]), side="right")
        low = high


def log_likelihood(model: Model, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each text's classes."""
    total = np.zeros(len(bounds) - 1)
    for part, going in _stretches(bounds):
        at, seen = bounds[part], np.zeros(len(part))
        state = np.broadcast_to(model.start, (len(part), len(model.start)))
        for step, n in enumerate(going):
            state = (state[:n] @ model.move if step else state) * model.emit[kinds[at[:n] + step]]
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            seen[:n] += np.log(scale)
        total[part] = seen
    return total


def expected_counts(model: Model, kinds: np.ndarray, bounds: np.ndarray) -> Model:
    """Expected uses of each start, transition and emission over the texts."""
    states = len(model.start)
    begun, moved, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))
    for part, going in _stretches(bounds):
        at = bounds[part]
        ahead = np.zeros((int(going.sum()), states), np.float32)
        scales, places = np.zeros(len(ahead), np.float32), np.concatenate([[0], np.cumsum(going)])
        state = np.broadcast_to(model.start, (len(part), states))
        seen = np.concatenate([kinds[at[:n] + step] for step, n in enumerate(going)])
        shown = model.emit[seen].astype(np.float32)
        for step, n in enumerate(going):
            own = slice(places[step], places[step + 1])
            state = (state[:n] @ model.move if step else state) * shown[own]
            scales[own] = state.sum(axis=1)
            state = state / scales[own, None]
            ahead[own] = state
        back = np.ones((0, states), np.float32)
        for step in range(len(going) - 1, -1, -1):
            own, n = slice(places[step], places[step + 1]), len(back)
            here = np.ones((going[step], states), np.float32)
            if n:
                later = slice(places[step + 1], places[step + 2])
                onward = shown[later] * back / scales[later, None]
                moved += ahead[own][:n].T @ onward
                here[:n] = onward @ model.move.T
            back = here
            ahead[own] *= back  # from here on, the state's probability given the whole text
        begun += ahead[: going[0]].sum(axis=0)
        emitted += np.stack([np.bincount(seen, weights=ahead[:, k], minlength=CLASSES) for k in range(states)], axis=1)
    return Model(begun, moved * model.move, emitted)


def estimate(counts: Model) -> Model:
    """Probabilities from counts; every event keeps a little, so that none is impossible."""
    emit = counts.emit + 0.01 * (counts.emit.sum(axis=1, keepdims=True) + 1) / counts.emit.shape[1]
    move, start = counts.move + 0.1, counts.start + 0.1
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows, data, bounds in arrays.pieces(batch):
            yield rows, *word_ids(data, bounds)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the column ``text``; every row has one end token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for _, ids, _ in _texts(batches):
            words, n = np.unique(ids, return_counts=True)
            both, place = np.unique(np.concatenate([held[0], words]), return_inverse=True)
            held = [both, np.bincount(place, weights=np.concatenate([held[1], n]), minlength=len(both)).astype(np.int64)]
            if len(both) > 1_000_000:
                yield from _columns(word=held[0].view(np.int64), n=held[1])
                held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        yield from _columns(word=held[0].view(np.int64), n=held[1])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _columns(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = len(next(iter(columns.values())))
    for low in range(0, size, 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[low : low + 50_000]) for c in columns.values()], names=list(columns))


def train(texts: DataFrame, states: int = STATES, passes: int = PASSES) -> Model:
    """Fit the model to the column ``text``: a start on 400 texts, then passes over all.

    Without any text, all events are equally likely.
    """
    share = min(1.0, 2 * START_TEXTS / max(texts.count(), 1))
    first = texts.select("text").sample(share, 11).limit(START_TEXTS).toArrow().to_batches()
    random = np.random.default_rng(11)
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), random.uniform(0.5, 1.5, (CLASSES, states)) / CLASSES)
    if not sum(b.num_rows for b in first):
        return estimate(Model(np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))))
    for _ in range(START_PASSES):
        model = estimate(_added(expected_counts(model, classes(ids), bounds) for _, ids, bounds in _texts(iter(first))))

    for _ in range(passes):
        shared = texts.sparkSession.sparkContext.broadcast(model)  # under 1 MB

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found = _added(expected_counts(shared.value, classes(ids), bounds) for _, ids, bounds in _texts(batches))
            if found:
                values = np.concatenate([x.ravel() for x in found])
                held = np.flatnonzero(values)
                yield from _columns(slot=held, n=values[held])

        sums = texts.select("text").mapInArrow(count, "slot long, n double").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
        flat = np.zeros(states + states * states + CLASSES * states)
        flat[sums["slot"]] = sums["n"]
        model = estimate(Model(flat[:states], flat[states : states + states**2].reshape(states, states), flat[states + states**2 :].reshape(CLASSES, states)))
    return model


def _added(counts: Iterator[Model]) -> Model | None:
    total = None
    for found in counts:
        total = found if total is None else Model(*(a + b for a, b in zip(total, found, strict=True)))
    return total


def score(documents: DataFrame, counts: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of each row's text, by the model and by word frequency alone.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that ``counts`` has),
    ``train_tokens``, ``base_score`` and ``score``. A null text is the empty text,
    which has its end token only. A word that training lacked has the chance of one
    more token of its class. Repeated rows each get a row.
    """
    spark = documents.sparkSession
    kinds = counts.groupBy(F.col("word").bitwiseAND(F.lit((2 << CLASS_BITS) - 1)).alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    sizes = np.ones(CLASSES)
    sizes[kinds["kind"]] += kinds["n"] + kinds["words"]
    total, words = int(kinds["n"].sum()), len(kinds) and int(kinds["words"].sum())
    top = counts.where(F.col("n") >= total * SHARE).toArrow()
    order = np.argsort(known := top["word"].to_numpy())
    shared = spark.sparkContext.broadcast((model, np.log10(sizes), known[order], np.log10(top["n"].to_numpy()[order] + 1.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, log_sizes, frequent, log_counts = shared.value
        for rows, ids, bounds in _texts(batches):
            kind, words = classes(ids), ids.view(np.int64)
            at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            found = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
            seen = np.where(found, log_counts[at], 0) if len(frequent) else np.zeros(len(words))
            starts = bounds[:-1]
            rest = np.concatenate([[0], np.cumsum(~found)])[bounds]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(found.astype(np.int64), starts)), pa.array(np.add.reduceat(seen, starts)),
                pa.array(log_likelihood(model, kind, bounds) / np.log(10) - np.add.reduceat(log_sizes[kind], starts)),
                pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(words[~found])),
            ], names=["doc_id", "n_tokens", "n_known", "seen", "shape", "rest"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    partly = stored(rows.mapInArrow(run, "doc_id long, n_tokens long, n_known long, seen double, shape double, rest array<long>").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rest = partly.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("also"))
    seen = F.col("seen") + F.coalesce("also", F.lit(0.0))
    return partly.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * float(np.log10(total + words + 1))).alias("base_score"), (seen + F.col("shape")).alias("score"))
