"""Repeated passages, aligned tokens and whitened vectors against plain versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopstream.llm import repeated_spans, token_alignment, token_counts, whitening


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- repeated passages --------------------------------------------------------------------

def without_repeats(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[k : k + width]) for w in words for k in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for k in range(len(w) - width + 1) if windows[tuple(w[k : k + width])] > 1 for j in range(k, k + width)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def passages(seed, width):
    """Made-up texts: random words with shared passages of lengths around ``width``, some of them edited, and loops."""
    rng = random.Random(seed)
    shared = [[f"s{p}_{rng.randrange(30)}" for _ in range(rng.randrange(max(2, width - 1), 3 * width + 2))] for p in range(12)]
    texts = [None, "", " \t\n", "one", " ".join(["loop"] * (2 * width)), " ".join(["a", "b", "A"] * width), "é " * width]
    for k in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"w{rng.randrange(9999)}" for _ in range(rng.randrange(width))]
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = f"edit{k}"
            words += passage[rng.randrange(2) :]
        texts.append(rng.choice(["", "\n"]) + rng.choice([" ", " \t", "\n"]).join(words))
    return texts + texts[20:23]


@pytest.mark.parametrize("width", [35, 10, 2, 1])
def test_repeated_passages_go_word_by_word(spark, width):
    texts = passages(width, width)
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_id string, place int").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_spans.remove_repeats(df, width).collect()}
    assert got == dict(enumerate(without_repeats(texts, width)))


def test_repeats_in_long_texts_repeated_rows_and_empty_tables(spark):
    rng = random.Random(5)
    text = " ".join(str(rng.randrange(10**6)) for _ in range(300_000))
    inner = " ".join(text.split(" ")[200_000:200_040])
    rows = [(1, text), (None, inner + " end"), (3, "only here"), (3, "only here"), (4, inner), (4, inner)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in repeated_spans.remove_repeats(df).collect()))
    assert got == [(0, 41, 40), (1, 300_000, 40), (3, 2, 0), (3, 2, 0), (4, 40, 40), (4, 40, 40)]
    assert repeated_spans.remove_repeats(df.limit(0)).count() == 0


def test_every_window_holds_an_edge():
    words = np.random.default_rng(1).integers(0, 50, 5000).astype(np.uint64)
    for width in (1, 2, 7, 35, 64):
        starts, _ = repeated_spans.find_edges(words, np.array([0, len(words)]), width)
        size, _ = repeated_spans.edge_words(width)
        held = np.searchsorted(starts, np.arange(len(words) - width + 1) + width - size, side="right") - np.searchsorted(starts, np.arange(len(words) - width + 1))
        assert (held > 0).all()


# --- aligned tokens --------------------------------------------------------------------------

def test_common_ends_are_all_found():
    rng = np.random.default_rng(2)
    for share in (0.9, 0.3, 0.02, 0.0):
        first, second = (np.flatnonzero(np.append(rng.random(4000) < share, True)) for _ in range(2))
        got = token_alignment.common_ends(first, second, np.array([-1, len(first) - 1]))
        assert (first[got] == np.intersect1d(first, second)).all()


def byte_table():
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def test_groups_and_links_match_a_walk_over_both_sequences(spark):
    texts = [None, "", " ", "a", "Hello  world\n\n ok", "naïve café 漢字仮名 🙂", "▁ is not a space", "x" * 500, "<s> <|endoftext|> [1,2]",
             " " * 3000 + "word" + "\n" * 2500, "The same words, the same words.", "The same words, the same words."]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(2)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(df, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")).collect()}
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    letters = byte_table()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    expected, counts = {}, Counter()
    for k, text in enumerate(texts):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        groups, links = [], []
        if text and b"".join(x for _, x in b) == f" {text}".encode():
            n_a, n_b = len(a), len(b)
            while a:  # take tokens from the shorter side until both have the same length
                left, right = [a.pop(0)], [b.pop(0)]
                while (x := sum(len(t) for _, t in left)) != (y := sum(len(t) for _, t in right)):
                    (left if x < y else right).append((a if x < y else b).pop(0))
                groups.append("|".join(",".join(str(i) for i, _ in side) for side in (left, right)))
                links.append((left[-1][0], right[-1][0]))
            expected[k] = (n_a, n_b, groups, links)
        else:
            expected[k] = (0, 0, [], [])
        counts.update(links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    assert got == {k: (n_a, n_b, len(g), len(g), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p), ";".join(g))
                   for k, (n_a, n_b, g, p) in expected.items()}
    assert expected[6][0] == 0 and expected[9][0] > 0
    empty = token_alignment.align_tokens(df.limit(0), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    assert empty.count() == 0


def test_long_white_space_has_the_tokens_of_one_encoding(spark):
    encoding, _ = token_counts.load_encoding(vocabulary("byte_bpe_50k.tiktoken"))
    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for gap in (" " * 2500, "\n" * 1200, " \t" * 900, "　" * 1100):
        for text in (gap, f"a{gap}", f"{gap}b", f"a{gap}b{gap} 'c"):
            assert token_counts.encode_whole(encoding, text).tolist() == plain.encode(text, add_special_tokens=False).ids
    df = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    got = token_counts.count_tokens(df, vocabulary("byte_bpe_50k.tiktoken")).groupBy("doc_id").sum("n_tokens").collect()
    assert all(r[1] > 1000 for r in got) and len(got) == 2


# --- whitened vectors ----------------------------------------------------------------------------

def test_rank_one_updates_keep_the_eigendecomposition():
    rng = np.random.default_rng(4)
    x = np.vstack([rng.integers(-9, 9, (40, 6)) * [1, 50, 3, 3, 0, 1] + 10**6, np.full((5, 6), 10**6)])
    parts = [whitening.Spectrum.empty(6) for _ in range(3)]
    for k, row in enumerate(x):
        parts[k % 3] = parts[k % 3].add(row)
    whole = parts[0].join(parts[1]).join(whitening.Spectrum.empty(6)).join(parts[2])
    centred = x - x.mean(0)
    scatter = centred.T @ centred
    assert whole.n == len(x) and (whole.sums == x.sum(0)).all()
    assert np.allclose(whole.basis @ np.diag(whole.values) @ whole.basis.T, scatter, atol=1e-9 * scatter.max())
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(6), atol=1e-12)


def test_whitened_vectors_match_a_direct_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(6)
    entries = rng.standard_normal((90, 5)) * [9, 5, 3, 2, 0] + 3
    rows = [(k, [float(v) for v in e], 1) for k, e in enumerate(entries)] + [(3, [float(v) for v in entries[3]], 1)]
    odd = [(200, None, 1), (201, [1.0, None, 1.0, 1.0, 1.0], 1), (202, [float("nan")] * 5, 1), (203, [float("inf")] * 5, 1), (204, [], 1), (205, [1.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(7)
    vectors = df.select("vec_id", "n", whitening.on_grid("embedding", 64, 1_000_000).alias("vector"))
    got = sorted(whitening.whiten(vectors, 3).collect(), key=lambda r: r.vec_id)
    x = np.array([np.floor(64 * np.array(e)).astype(int) for _, e, _ in sorted(rows, key=lambda r: r[0])])
    centred = x - x.mean(0)
    values, ways = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ ways[:, :1:-1] / np.sqrt(values[:1:-1])
    assert [r.vec_id for r in got] == sorted(r[0] for r in rows)
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(expected), atol=1e-9)
    assert np.allclose(got[0].explained, values[:1:-1] / values.sum()) and got[0].identity_error < 1e-9
    shifted = x.astype(object) + 1_000_000
    assert [r.deviation for r in got] == [int(((len(x) * v - shifted.sum(0)) ** 2).sum()) for v in shifted]


def test_vectors_without_spread_have_no_components(spark):
    df = spark.createDataFrame([(1, [7, 7]), (2, [7, 7])], "vec_id long, vector array<long>")
    assert [(r.whitened, r.deviation, r.identity_error) for r in whitening.whiten(df).collect()] == [([], 0, 0.0)] * 2
    assert whitening.whiten(df.limit(0)).count() == 0
