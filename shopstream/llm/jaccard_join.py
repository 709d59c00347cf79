"""Exact Jaccard join of documents on word shingles, by pivots and metric regions.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold, that is when their Jaccard distance is at most ``radius``.

1. Documents with equal sets are one *text* from here on.
2. A shingle that several texts have among their lowest hashes makes the
   smallest of them a *pivot*, and those texts form its region. Texts at distance
   1 from each other, nearly all pairs of a corpus, so never meet.
3. The texts of a large region become a *crowd*, each text in one at most. Links
   inside it follow from how far its texts are from a common centre, see
   ``_crowd_links``; few of them have to be compared.
4. Other pairs of a large region meet in blocks, so no task holds it whole. In
   each, texts whose lowest hashes overlap too little to link part.
5. What remains is joined exactly on whole sets by recursion: pivots cut the
   texts into Voronoi cells, and a text is also copied into each cell that is at
   most ``2 * radius`` further away than its own. By the triangle inequality every
   linked pair then shares a cell.
6. Each part returns a spanning forest of its links, and components grow from
   those by repeated hooking to the smallest neighbour.

Shingles are compared by 64-bit hashes. A linked pair can be missed in step 2
only if its lowest hashes have nothing usable in common, with a chance under
``2 ** -30`` for the most unfavourable pair at a similarity of 0.75.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm import arrays
from shopstream.llm.tables import stored

SHINGLE_WORDS = 5
#: Similarity from which documents link, in hundredths.
PERCENT = 75
#: Lowest hashes of a set that stand for it when regions form.
SKETCH = 64
#: A shingle in the sketches of more texts than this is a common passage.
COMMON = 64
#: Texts of a region that one task compares with as many others; a larger region is a crowd.
BLOCK = 256
#: Texts of a crowd from which its centre is taken.
CENTRE_TEXTS = 64
#: Shingles of a crowd that are searched together for those that several texts have.
SHARE = 1 << 16
#: Kinds of texts of a crowd that one task compares with as many others.
KINDS = 1024
TEXT = {"text_id": "long", "copies": "long", "crowd": "long"}
#: Texts compared with a single matrix product; larger cells get pivots of their own.
CELL = 128
PIVOTS = 8


def jaccard_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per row of ``documents``: its set size, links and component.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id that links reach, its own included) and ``n_links`` (other
    documents that link with it directly). A text without words has an empty set
    and links with nothing. A row without an id can link others but is never a
    component's name; alone, its component is null. Repeated rows are documents
    of their own. ``percent`` must be 75 or more.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).withColumn("print", F.xxhash64("text"))
    members = stored(rows.mapInArrow(_sketches, "doc_id long, print long, n_shingles long, set_id string, sketch array<long>"), "jaccard-sets")
    # each text goes by a number of its own, as rows may lack an id or share one; a sample row leads back to its words
    texts = stored(
        members.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "print")).alias("sample"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")
        ).withColumn("text_id", F.xxhash64("set_id")), "jaccard-texts")
    regions = stored(_regions(texts), "jaccard-regions")
    crowds = stored(_crowds(regions), "jaccard-crowds")
    parts = stored(_parts(texts, regions, crowds), "jaccard-parts")
    links = stored(_links(rows, texts, crowds, parts, percent).unionByName(_crowd_links(rows, texts, crowds, percent)), "jaccard-links")
    roots = components(links.where("linked is not null").select(F.col("text_id").alias("a"), F.col("linked").alias("b")))
    grouped = stored(
        texts.select("set_id", "text_id", "copies", "sample.doc_id")
        .join(links.groupBy("text_id").agg(F.sum("n_links").alias("linked")), "text_id", "left")
        .join(roots.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
        .select("set_id", "doc_id", "copies", F.coalesce("linked", F.lit(0)).alias("linked"), F.coalesce("root", "text_id").alias("root")), "jaccard-grouped")
    names = grouped.where("linked > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(names, "root", "left").select(
        "set_id", F.coalesce("component_id", "doc_id").alias("component_id"), (F.col("copies") - 1 + F.col("linked")).alias("n_links"))
    return members.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _digest(shingles: np.ndarray) -> str:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in arrays.pieces(batch):
            sets = arrays.shingle_sets(data, bounds, SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("print"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.string()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "print", "n_shingles", "set_id", "sketch"])


def _regions(texts: DataFrame) -> DataFrame:
    """``(text_id, pivot)``: texts that share a pivot may link, others don't."""
    keys = texts.select("text_id", F.size("sketch").alias("n_keys"), F.explode("sketch").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n"), F.min("text_id").alias("pivot")).where("n > 1"), "jaccard-pivots")
    common = F.col("n") > COMMON
    # a text of which a quarter or more is common passages also meets others through these
    return keys.join(shared, "key").groupBy("text_id").agg(
        (F.sum(common.cast("int")) * 4 >= F.first("n_keys")).alias("all"),
        F.collect_set(F.when(~common, F.col("pivot"))).alias("rare"), F.collect_set("pivot").alias("any"),
    ).select("text_id", F.explode(F.when(F.col("all"), F.col("any")).otherwise(F.col("rare"))).alias("pivot"))


def _crowds(regions: DataFrame) -> DataFrame:
    """``(text_id, crowd, n)``: the largest region of each text that is in one of more than a block."""
    large = regions.groupBy("pivot").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    return regions.join(large, "pivot").groupBy("text_id").agg(F.max(F.struct("n", "pivot")).alias("region")).select(
        "text_id", F.xxhash64("region.pivot").alias("crowd"), "region.n")


def _parts(texts: DataFrame, regions: DataFrame, crowds: DataFrame) -> DataFrame:
    """``(part, text_id)``: small groups of texts such that each linked pair shares one or a crowd."""
    regions = regions.join(crowds.select("text_id", "crowd"), "text_id", "left")
    # the texts of a region's main crowd only meet the others
    main, n = F.coalesce("main.n", F.lit(0)), F.col("n")
    sizes = stored(
        regions.groupBy("pivot", "crowd").agg(F.count("*").alias("n"))
        .groupBy("pivot").agg(F.max(F.when(F.col("crowd").isNotNull(), F.struct("n", "crowd"))).alias("main"), F.sum("n").alias("n"))
        .where((n > 1) & (n > main)).withColumn("inner", F.when(n > BLOCK, F.ceil(main / BLOCK)).otherwise(0).cast("int"))
        .select("pivot", F.col("main.crowd").alias("main"), "inner", F.ceil((n - F.when(F.col("inner") > 0, main).otherwise(0)) / BLOCK).cast("int").alias("outer")), "jaccard-sizes")
    inside, text, other = F.col("crowd").eqNullSafe(F.col("main")) & (F.col("inner") > 0), F.xxhash64("text_id"), F.col("other")
    dealt = (
        regions.join(sizes, "pivot").join(texts.select("text_id", "sketch"), "text_id")
        .withColumn("own", F.when(inside, F.col("outer") + F.pmod(text, F.col("inner"))).otherwise(F.pmod(text, F.col("outer"))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))))
        .select(F.xxhash64("pivot", F.least("own", other), F.greatest("own", other)).alias("region"), "text_id", F.coalesce("crowd", "text_id").alias("crowd"), "sketch")
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list] = ([], [])
        for table in arrays.groups(batches, "region"):
            ids = table["text_id"].to_numpy()
            for group in _plausible(_lists(table["sketch"]), table["crowd"].to_numpy()) if len(ids) > 1 else ():
                own = np.sort(ids[group])
                found[0].extend([int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)] * len(own))
                found[1].extend(own.tolist())
            if len(found[0]) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["part", "text_id"])
                found = ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["part", "text_id"])

    return dealt.repartition("region").sortWithinPartitions("region").mapInArrow(split, "part long, text_id long").distinct()


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [x.values.to_numpy(zero_copy_only=False) for x in column]


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    sizes = [len(s) for s in sets]
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    met = times[value] > 1  # a value of one set is in no intersection
    row, value = row[met], (np.cumsum(times > 1) - 1)[value[met]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    step = max(1, (16 << 20) // len(sets))
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, step):
        a, b = np.searchsorted(value, [low, low + step])
        held = np.zeros((len(sets), min(step, int(value[-1]) + 1 - low)), np.float32)
        held[row[a:b], value[a:b] - low] = 1
        shared += held @ held.T
    shared[np.diag_indices(len(sets))] = sizes
    return shared


def _plausible(sketches: list[np.ndarray], crowds: np.ndarray) -> list[np.ndarray]:
    """Groups of two or more texts joined by sketches of different crowds that share a quarter of their hashes.

    Texts that link share three quarters on average; of 64 hashes they share under
    a quarter with a chance of about 1e-15.
    """
    sizes = np.array([len(s) for s in sketches])
    near = (_overlaps(sketches) * 4 >= np.minimum(sizes[:, None], sizes)) & (crowds[:, None] != crowds)
    label = _labels(near)
    return [g for k in np.unique(label) if len(g := np.flatnonzero(label == k)) > 1]


def _labels(near: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric matrix reaches."""
    label = np.arange(len(near))
    while True:
        low = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def linked_pairs(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Which of the distinct sets link, as a symmetric matrix; exact at any size."""
    near = np.zeros((len(sets), len(sets)), bool)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    radius = 1 - percent / 100 + 1e-6

    def join(rows: np.ndarray) -> None:
        if len(rows) > CELL:
            pivots = rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)]
            far = np.stack([_distances(sets, rows, p) for p in pivots], axis=1)
            window = far <= far.min(axis=1, keepdims=True) + 2 * radius
            # texts as far as can be from every pivot meet in one cell of their own
            lost = far.min(axis=1) > 1 - radius
            cells = [rows[window[:, k] & ~lost] for k in range(PIVOTS)] + [rows[far.min(axis=1) > 1 - 2 * radius]]
            if max(map(len, cells)) <= 0.7 * len(rows):
                for cell in cells:
                    join(cell)
                return
        if len(rows) > 1:
            shared = _overlaps([sets[i] for i in rows]).astype(np.int64)
            union = sizes[rows][:, None] + sizes[rows] - shared
            near[np.ix_(rows, rows)] |= 100 * shared >= percent * union

    join(np.arange(len(sets)))
    near[np.diag_indices(len(sets))] = False
    return near


def _distances(sets: list[np.ndarray], rows: np.ndarray, pivot: int) -> np.ndarray:
    held, sizes = np.concatenate([sets[i] for i in rows]), np.array([len(sets[i]) for i in rows])
    at = np.minimum(np.searchsorted(sets[pivot], held), len(sets[pivot]) - 1)
    shared = np.add.reduceat((sets[pivot][at] == held).astype(np.int64), np.cumsum(sizes) - sizes)
    return 1 - shared / (sizes + len(sets[pivot]) - shared)


def _full_sets(rows: DataFrame, texts: DataFrame, columns: dict[str, str], kind: str) -> DataFrame:
    """``columns`` of ``texts``, given with their types, and all ``shingles`` of each, as ``kind``: binary or array<long>."""
    kept = list(columns)
    wanted = texts.select(*kept, "set_id", F.col("sample.doc_id").alias("_id"), F.col("sample.print").alias("_print"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, data, bounds in arrays.pieces(batch):
                sets = arrays.shingle_sets(data, bounds, SHINGLE_WORDS)
                right = pa.array([_digest(s) == k for s, k in zip(sets, own.column("set_id").to_pylist(), strict=True)], pa.bool_())
                held = pa.array([s.tobytes() for s in sets], pa.binary()) if kind == "binary" else pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in kept), held], names=[*kept, "shingles"]).filter(right)

    return rows.join(wanted, (F.col("print") == F.col("_print")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select(*kept, "set_id", "text").mapInArrow(
        read, ", ".join(f"{c} {t}" for c, t in {**columns, "shingles": kind}.items()))


def _links(rows: DataFrame, texts: DataFrame, crowds: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """``(text_id, linked, n_links)``: forests of links outside crowds, and link counts that add up over parts."""
    homes = parts.groupBy("text_id").agg(F.sort_array(F.collect_set("part")).alias("parts"))
    wanted = homes.join(texts, "text_id").join(crowds, "text_id", "left").withColumn("crowd", F.coalesce("crowd", "text_id"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.groups(batches, "part"):
            part, ids = table["part"][0].as_py(), table["text_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            order = order[np.append(True, ids[order[1:]] != ids[order[:-1]])]  # a repeated row counts as a copy already
            ids, copies = ids[order], table["copies"].to_numpy()[order]
            held, homes = table["shingles"], table["parts"].to_pylist()
            near = linked_pairs([np.frombuffer(held[int(i)].as_buffer(), np.uint64) for i in order], percent)
            crowd = table["crowd"].to_numpy()[order]
            near &= crowd[:, None] != crowd
            label = _labels(near)
            counted = near.copy()
            several = [k for k, i in enumerate(order) if len(homes[i]) > 1]
            for n, i in enumerate(several):  # two texts that share parts count their link in the first
                for j in several[n + 1 :]:
                    if near[i, j] and min(set(homes[order[i]]) & set(homes[order[j]])) != part:
                        counted[i, j] = counted[j, i] = False
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(ids[label], pa.int64(), mask=label == np.arange(len(ids))),
                pa.array(counted @ copies, pa.int64()),
            ], names=["text_id", "linked", "n_links"])

    return (
        _full_sets(rows, wanted, TEXT | {"parts": "array<long>"}, "binary").withColumn("part", F.explode("parts")).repartition("part").sortWithinPartitions("part")
        .select("part", "text_id", "copies", "crowd", "parts", "shingles").mapInArrow(join, "text_id long, linked long, n_links long")
    )


def _shares(weighed: DataFrame) -> DataFrame:
    """``(region, text_id, shingles)``: what each text has in ``differs``, dealt by shingle into shares of its crowd.

    A row holds all that a text has in a share, so there are never more rows than
    shingles, and far fewer unless a crowd has very many texts.
    """
    shares = weighed.groupBy("crowd").agg(F.ceil(F.sum(F.size("differs")) / SHARE).alias("shares"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("differs")
            row, shingle = np.repeat(np.arange(len(held)), held.value_lengths()), held.flatten().to_numpy()
            share = shingle % batch.column("shares").to_numpy()[row]
            order = np.lexsort((share, row))
            row, share = row[order], share[order]
            starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (share[1:] != share[:-1]))[: len(row)])
            yield pa.RecordBatch.from_arrays([
                batch.column("crowd").take(pa.array(row[starts])), pa.array(share[starts]), batch.column("text_id").take(pa.array(row[starts])),
                pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()), pa.array(shingle[order])),
            ], names=["crowd", "share", "text_id", "shingles"])

    return weighed.join(shares, "crowd").where(F.size("differs") > 0).select("crowd", "shares", "text_id", "differs").mapInArrow(
        deal, "crowd long, share long, text_id long, shingles array<long>").select(F.xxhash64("crowd", "share").alias("region"), "text_id", "shingles")


def _common(weighed: DataFrame) -> DataFrame:
    """``(text_id, common)``: the shingles in ``differs`` that other texts of the crowd have there too, if any."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.groups(batches, "region"):
            held = table["shingles"].combine_chunks()
            shingle = held.flatten().to_numpy()
            _, place, times = np.unique(shingle, return_inverse=True, return_counts=True)
            met = times[place] > 1
            ends = np.append(0, np.cumsum(met))[np.append(0, np.cumsum(held.value_lengths()))]
            yield pa.RecordBatch.from_arrays([
                table["text_id"].combine_chunks(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingle[met])),
            ], names=["text_id", "shingles"]).filter(pa.array(np.diff(ends) > 0))

    return _shares(weighed).repartition("region").sortWithinPartitions("region").mapInArrow(meet, "text_id long, shingles array<long>").groupBy("text_id").agg(
        F.sort_array(F.flatten(F.collect_list("shingles"))).alias("common"))


def _crowd_links(rows: DataFrame, texts: DataFrame, crowds: DataFrame, percent: int) -> DataFrame:
    """``(text_id, linked, n_links)`` for the pairs of texts in the same crowd, exact.

    The centre ``C`` of a crowd is the set of shingles that most of its texts have.
    A text that lacks ``r`` of them and adds ``a`` others has the weight
    ``100 * r + percent * a``. Two texts link when their weights add up to at most
    ``(100 - percent) * |C| + (100 + percent) * both``, where ``both`` counts the
    shingles that both lack or both add. So

    * pairs light enough without ``both`` are counted by weight, not compared;
    * texts too heavy for all they could have in common with others link no more;
    * the rest is compared by kind: texts of one weight that differ from the centre
      in the same shingles, but for those that no other text lacks or adds.
    """
    # a repeated row counts as a copy already
    sets = stored(_full_sets(rows, texts.join(crowds, "text_id"), TEXT | {"n": "long"}, "array<long>").dropDuplicates(["text_id"]), "jaccard-crowd-sets")
    sample = sets.where(F.pmod(F.xxhash64("text_id"), F.col("n")) < CENTRE_TEXTS)
    centres = stored(
        sample.select("crowd", F.explode("shingles").alias("shingle")).groupBy("crowd", "shingle").agg(F.count("*").alias("n"))
        .join(sample.groupBy("crowd").agg(F.count("*").alias("of")), "crowd").where("2 * n > of")
        .groupBy("crowd").agg(F.collect_list("shingle").alias("centre")), "jaccard-centres")
    lacks, adds = F.array_except("centre", "shingles"), F.array_except("shingles", "centre")
    weighed = stored(
        sets.join(centres, "crowd", "left").withColumn("centre", F.coalesce("centre", F.array().cast("array<long>")))
        .select("crowd", "text_id", "copies", (F.size("centre") * (100 - percent)).cast("long").alias("free"),
                (F.size(lacks) * 100 + F.size(adds) * percent).cast("long").alias("weight"), F.concat(lacks, adds).alias("differs")), "jaccard-weights")
    lightest = weighed.groupBy("crowd").agg(F.min(F.struct("weight", "text_id")).alias("lightest"))
    members = stored(
        weighed.drop("differs").join(_common(weighed), "text_id", "left").join(lightest, "crowd")
        .withColumn("common", F.coalesce("common", F.array().cast("array<long>"))).withColumn("kind", F.xxhash64("crowd", "weight", "common")), "jaccard-members")

    # how many copies are light enough for each weight, by a running sum over the weights of a crowd
    weights = members.groupBy("crowd", "free", "weight").agg(F.sum("copies").alias("copies"))
    asked = weights.select("crowd", "weight", (F.col("free") - F.col("weight")).alias("at"), F.lit(0).cast("long").alias("copies"), F.lit(1).alias("asks"))
    line = asked.unionByName(weights.select("crowd", "weight", F.col("weight").alias("at"), "copies", F.lit(0).alias("asks")))
    light = line.withColumn("n", F.sum("copies").over(Window.partitionBy("crowd").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0))).where("asks = 1 and n > 0")
    itself = F.when(F.col("weight") * 2 <= F.col("free"), F.col("copies")).otherwise(0)
    certain = members.join(light.select("crowd", "weight", "n"), ["crowd", "weight"]).select("text_id", F.col("lightest.text_id").alias("linked"), (F.col("n") - itself).alias("n_links"))

    room = F.col("free") + F.size("common") * (100 + percent)
    kinds = stored(
        members.where((F.size("common") > 0) & (F.col("weight") + F.col("lightest.weight") <= room))
        .groupBy("kind").agg(F.min("text_id").alias("text_id"), F.sum("copies").alias("copies"), *(F.first(c).alias(c) for c in ("crowd", "free", "weight", "common"))), "jaccard-kinds")
    blocks = kinds.groupBy("crowd").agg(F.ceil(F.count("*") / KINDS).cast("int").alias("blocks"))
    dealt = (
        kinds.join(blocks, "crowd").withColumn("own", F.pmod("kind", "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("crowd", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "own", (F.col("own") == F.col("other")).alias("alone"), "kind", "text_id", "copies", "free", "weight", "common")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.groups(batches, "region"):
            own, ids, weight = (table[c].to_numpy() for c in ("own", "text_id", "weight"))
            over = weight[:, None] + weight - table["free"][0].as_py()
            near = (over > 0) & (over <= (100 + percent) * _overlaps(_lists(table["common"])).astype(np.int64))
            if not table["alone"][0].as_py():  # pairs inside a block meet where it is alone
                near &= own[:, None] != own
            yield pa.RecordBatch.from_arrays(
                [table["kind"].combine_chunks(), pa.array(ids, pa.int64()), pa.array(ids[_labels(near)], pa.int64()), pa.array(near @ table["copies"].to_numpy(), pa.int64())],
                names=["kind", "text_id", "linked", "n"])

    found = stored(dealt.repartition("region").sortWithinPartitions("region").mapInArrow(compare, "kind long, text_id long, linked long, n long").where("n > 0"), "jaccard-compared")
    itself = F.when((F.col("weight") * 2 > F.col("free")) & (F.col("weight") * 2 <= room), F.col("copies")).otherwise(0)
    compared = members.join(found.groupBy("kind").agg(F.min("text_id").alias("linked"), F.sum("n").alias("n")), "kind").select("text_id", "linked", (F.col("n") - itself).alias("n_links"))
    return certain.unionByName(compared).unionByName(found.select("text_id", "linked", F.lit(0).cast("long").alias("n_links")))


def components(edges: DataFrame) -> DataFrame:
    """``(doc_id, root)``: the smallest id that each id in the edges ``(a, b)`` reaches.

    Each turn hangs every larger neighbour, then every smaller one, on the
    smallest; components become stars in a number of turns that grows with the
    logarithm of their size.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "components")
        large = stored(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "components")
        low = stored(large.groupBy("a").agg(F.min("b").alias("low")), "components")
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        after = stored(small.select("e.*").where("a <> b").distinct(), "components")
        if not after.join(edges, ["a", "b"], "left_anti").take(1) and after.count() == edges.count():
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("root"))
        edges = after
