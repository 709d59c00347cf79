"""Sharding, packing, archives and the whole pipeline."""

import hashlib
import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopstream.llm import packing, sharding, tables, warc


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_one_more_shard_takes_rows_only_into_itself(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "1 as shard", "2 as size").unionByName(spark.createDataFrame([(None, 1, 2)] * 3, "doc_id long, shard int, size int"))
    for n in (1, 5, 16):
        rows = sharding.assign_shards(df, "doc_id", n).collect()
        more = {r.doc_id: r.shard for r in sharding.assign_shards(df, "doc_id", n + 1).collect()}
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
            assert r.grown_shard == more[r.doc_id] and r.grown_shard in (r.shard, n)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(n))
        assert max(map(len, slots.values())) < 1.5 * 4000 / n
        assert 0.6 / (n + 1) < sum(r.grown_shard == n for r in rows) / 4000 < 1.5 / (n + 1)
    assert sharding.assign_shards(df.limit(0), "doc_id", 4).count() == 0


def test_shard_folders_hold_every_row(spark, scratch):
    sharding.write_shards(spark.range(50).toDF("doc_id"), "doc_id", 4, f"{scratch}/shards")
    assert sorted(r.doc_id for r in spark.read.parquet(f"{scratch}/shards").collect()) == list(range(50))


ODD = ["", " ", "  a  b ", "Don't STOP’s it'S", "ΑΣ ΣΑΣ Σ", "İstanbul ẞ ß", "é a ́b", "x\x1cy \x85z q w", "<|endoftext|>a b<|startoftext|>",
       "１２3 ½ ²", "日本語 텍스트 🙂🙂", "a\nb\t\tc", "\x00 \x01", "long " * 9000]


def test_pieces_put_together_are_the_tokenizer_s_ids(spark, vocabulary):
    rng = random.Random(3)
    texts = [None, *ODD, *(" ".join(rng.choices(["the", "Of", "bleing,", "ouère"], k=rng.randrange(900))) for _ in range(60))]
    df = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, curve int")
    rows = packing.pack_documents(df, vocabulary).collect()
    whole = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, r.doc_tokens, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = [i for _, _, part in sorted(pieces[k]) for i in part]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert {n for _, n, _ in pieces[k]} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.LENGTH
    assert len(sequences) == -(-sum(r.length for r in rows) // packing.LENGTH)
    assert packing.pack_documents(df.limit(0), vocabulary).count() == 0


def test_forgotten_words_get_the_same_ids_again(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 30)
    encoder, whole = packing.WordEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    letters = [" ".join(f"{chr(c)}{chr(c + 1)},x" for c in range(k, k + 40)) for k in range(33, 1200, 40)]
    for _ in range(2):
        for texts in ([*ODD, ""], *([text, "the end."] for text in letters)):
            ids, sizes = encoder.encode(texts)
            found = [whole.encode(t, add_special_tokens=False).ids for t in texts]
            assert ids.tolist() == [i for own in found for i in own] and sizes.tolist() == list(map(len, found))


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>" + "é" * 100
    rows = [(5, "http://a/ b", long), (2, "http://a/c%20d", long), (9, None, long), (3, "u", "short"), (1, "u", "short"), (4, "u", None), (None, "u", "x" * 200), (7, "u", "\r\n\r\n" * 40)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    index = warc.write_archives(df, f"{scratch}/warc")
    got = {r.page_id: r for r in warc.read_records(index, f"{scratch}/warc").collect()}
    assert len(got) == len(rows)
    for name, _, html in rows:
        r, payload = got[name], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = 2 if html == long else None
        assert (r.record_type, r.refers_to) == (("revisit", first) if first not in (None, name) else ("response", None))
        assert got[r.refers_to if r.refers_to else name].payload == payload
    assert got[5].url == "http://a/%20b" and got[2].url == "http://a/c%20d" and got[9].url is None
    some = warc.read_records(index.where("page_id in (3, 7)"), f"{scratch}/warc").collect()
    assert sorted(r.page_id for r in some) == [3, 7]
    assert warc.read_records(warc.write_archives(df.limit(0), f"{scratch}/none"), f"{scratch}/none").count() == 0


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    texts = tables.stored(spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) as text"), "texts")
    found = [r.n for r in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 3000 and max(found) * 10_000 < 5_000_000


def test_pipeline_keeps_clean_documents(spark, scratch):
    rng = random.Random(8)
    clean = [" ".join(f"{'kato'[rng.randrange(3):]}{rng.choice('abcdefgh')}{rng.choice('mnopq')}" for _ in range(80)) for _ in range(12)]
    question = " ".join(f"question{chr(97 + k)}" for k in range(14))
    texts = {k: t for k, t in enumerate(clean)}
    texts |= {20: clean[0], 21: clean[1] + " more", 22: "12345 !!", 23: None, 24: f"{clean[2][:50]} {question}"}
    docs = spark.createDataFrame([(k, t, "aa" if k % 2 else None, "s", 0) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(docs.where("doc_id = 5")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(1, 12), 20]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {*range(1, 12), 20}
    assert corpus_pipeline.STAGES[-1][1](spark, kept.limit(0), scratch).count() == 0
