"""Decontamination, language ID, token counts, page text and the language model."""

import itertools
import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from shopstream.llm import decontaminate, hidden_markov, html_text, language_id, token_counts


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


@pytest.mark.parametrize("size", [8_000_000, 200])
def test_passages_match_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", size)
    rng = random.Random(5)
    items = [(1, " ".join(f"é{rng.randrange(9)}" for _ in range(25))), (2, "Short one"), (3, "..."), (4, None), (None, "no id"), (10, " ".join(f"b{k}" for k in range(10)))]
    texts = [None, "", "short, ONE! and short one", "xshort one", "no-id", f"É {items[0][1].replace(' ', ' - ')} ü", " ".join(f"b{k}" for k in range(9)), "a " + items[-1][1].upper() + "."]
    texts += [" ".join(f"é{rng.randrange(9)}" for _ in range(60)) + " " + items[0][1][rng.randrange(30) :] for _ in range(20)]
    got = decontaminate.find_passages(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, items int"),
                                      spark.createDataFrame(items, "item_id long, text string")).collect()
    for row in got:
        own = words(texts[row.doc_id])
        hit, found = set(), set()
        for name, item in items:
            wanted = [w for w, _, _ in words(item)]
            n = min(10, len(wanted))
            for k, i in itertools.product(range(len(wanted) - n + 1 if n else 0), range(len(own))):
                if [w for w, _, _ in own[i : i + n]] == wanted[k : k + n]:
                    hit |= set(range(i, i + n))
                    found.add("null" if name is None else str(name))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
        covered = {k for k, (_, a, b) in enumerate(own) if any(s.start <= a and b <= s.end for s in row.spans)}
        assert covered == hit
    assert len(got) == len(texts)


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["tion", "eau", "é"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    rows = [(k, text(lang, rng.randrange(3, 60)), lang) for k, lang in enumerate(rng.choices(list(syllables), k=150))]
    model = language_id.train(spark.createDataFrame([*rows, (None, "x", None), (1, None, "aa")], "doc_id long, text string, lang string"))
    odd = [(1000, None), (1001, ""), (1002, "123 !?"), (1003, "a" * 3_000_000), (None, "sch ung")]
    unseen = [(500 + k, text(lang, 12)) for k, lang in enumerate(list(syllables) * 10)]
    got = language_id.identify(spark.createDataFrame(odd + unseen, "doc_id long, text string"), model).collect()
    found = {r.doc_id: r for r in got}
    assert [found[k].lang_pred for k in (1000, 1001, 1002)] == ["und"] * 3 and len(got) == len(odd) + len(unseen)
    assert all(found[500 + k].lang_pred == lang for k, lang in enumerate(list(syllables) * 10))
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(spark.createDataFrame(unseen, "doc_id long, text string"), nothing).collect()} == {"und"}


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ei", "den"], "cc": ["vyx", "zoq", "ju", "wp"]}  # made up for the test

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    labelled = [(k, text(lang, rng.randrange(3, 60)), lang) for k, lang in enumerate(["aa", "bb"] * 100)]
    clean = [(1000 + k, text(lang, n), None) for k, (lang, n) in enumerate([("aa", 40), ("bb", 40), ("aa", 2), ("bb", 1)] * 5)]
    short = [(1100, "Ok", None), (1101, "Hi, Kim!", None)]
    junk = "".join(rng.choices("bcdfghjklmnpqrstvwxz ", k=400))
    foreign = [(2000, text("cc", 40), None), (2001, text("cc", 40), None), (2002, junk, None), (2003, "Все люди рождаются свободными и равными. " * 4, None), (2004, "12 !?", None)]
    docs = spark.createDataFrame([*labelled, *clean, *short, *foreign], "doc_id long, text string, lang string")
    stay = {r.doc_id for r in corpus_pipeline.in_a_known_language(spark, docs, "").collect()}
    assert stay == {row[0] for row in [*labelled, *clean, *short]}


@pytest.mark.parametrize("languages", [1, 2, 4, 12])
def test_codewords_differ(languages):
    code = language_id.codewords(languages)
    assert len({tuple(row) for row in code}) == languages


def test_token_counts_add_up(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.load_encoding(ranks)
    rows = [(1, "One line\n\n\nand é more", "title"), (2, None, None), (3, "", "x\n"), (4, "\n", "<|endoftext|>"), (5, "日本\n語 " * 50, "t")]
    for rule in token_counts.RULES:
        df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, title string, section int")
        got = token_counts.count_tokens(df, ranks, ("title", "text"), rule=rule).collect()
        for name, text, title in rows:
            own = [r for r in got if r.doc_id == name]
            assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(f"{title or ''}\n{text or ''}"))
            for field, value in (("title", title or ""), ("text", text or "")):
                parts = sorted((r.section, r.start, r.end) for r in own if r.field == field)
                assert "".join(value[a:b] for _, a, b in parts) == value
                assert [value[a:b] for _, a, b in parts] == (value.splitlines(keepends=True) or [""])


def test_boundary_rules():
    ends, bounds = np.array([2, 7, 9]), np.array([0, 4, 9])  # the second token has bytes 2-6
    assert token_counts.attribute(ends, bounds, "first").tolist() == [2, 1]
    assert token_counts.attribute(ends, bounds, "last").tolist() == [1, 2]
    assert token_counts.attribute(ends, bounds, "most").tolist() == [1, 2]


PAGES = {
    "<p>One <b>two</b>,\n three<br>four<p>A &amp; B": "One two, three\nfour\n\nA & B",
    "<title>no</title><style>p{}</style><body>yes<script>'</p>'</script><div hidden>no<p>no</div><i style='Display: none'>no</i>": "yes",
    "<ul><li>a<li>b<ol start=3><li>c<li><p>d</ol></ul>end": "- a\n- b\n  3. c\n  4. d\n\nend",
    "<table><tr><th>Name<th>N<tr><td>Al<td>100<tr><td>Barbara<td>7</table>": "Name     N\nAl       100\nBarbara  7",
    "<pre>a\n   b</pre>c": "a\n   b\n\nc",
    "<!-- <p>no --><a title='x>y'>link</a> 1 < 2 <em>x</em><!DOCTYPE html>": "link 1 < 2 x",
    "</p></div><td>cell</td> <unknown>kept": "cell kept",
    "<p class='nav hidden md' title=\"The hidden cost\">a<p data-x=' style=display:none'>b<p style='backface-visibility: hidden'>c": "a\n\nb\n\nc",
    "<p HIDDEN=''>no<p class=x style=display:none>no<p hidden style='display: flex'>a<p style='color:red;visibility:hidden !important'>no": "a",
    "<ol title=' start=7' start='2'><li>a</ol>": "2. a",
    "If <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><mspace/><annotation>no</annotation></math> then": "If x= 1 2 then",
    "<svg><title>no</title><desc>no<p>no</desc><defs><text>no</text></defs><defs/>no<g><text>Jan</text><text x='1'>Fe<tspan>b</tspan></text></g></svg>end": "Jan Feb end",
    "<svg hidden><text>no</text></svg><svg><text style='display:none'>no</text><svg><text>a</text></svg><foreignObject><p>b</p></foreignObject></svg><svg/>c": "a\n\nb\n\nc",
    "<p>a<svg><foreignObject><p>b</foreignObject><desc>no</desc>no</svg>": "a\n\nb",
    "<svg><path d='M0'><p>after a drawing left open": "after a drawing left open",
    "": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_page_text(page):
    assert html_text.render(page) == PAGES[page]


def test_odd_pages(spark):
    rows = [(1, None), (1, None), (None, "<div>" * 50_000 + "deep"), (3, "<" * 20_000), (4, "<a b='" * 300)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert [r.text for r in got[:3]] == ["", "", "deep"] and len(got) == 5


def test_forward_recursion_is_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    emit = rng.random((hidden_markov.CLASSES, 3))
    model = hidden_markov.Model(np.array([0.2, 0.3, 0.5]), rng.dirichlet([1, 1, 1], 3), emit / emit.sum(axis=0))
    texts = [[4], [5, 6, 7], [5, 5], [1, 2, 3, 4, 5]]
    got = hidden_markov.log_likelihood(model, np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    for text, value in zip(texts, got, strict=True):
        total = sum(model.start[path[0]] * np.prod([model.move[a, b] for a, b in itertools.pairwise(path)]) * np.prod([model.emit[w, s] for w, s in zip(text, path, strict=True)])
                    for path in itertools.product(range(3), repeat=len(text)))
        assert np.isclose(value, np.log(total))
    counts = hidden_markov.expected_counts(model, np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    assert np.isclose(counts.start.sum(), 4) and np.isclose(counts.move.sum(), 7, rtol=1e-4) and np.isclose(counts.emit.sum(), 11, rtol=1e-4)


def test_model_beats_word_frequency_on_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "SHARE", 0.01)  # so that rare words take the other way
    rng = random.Random(4)
    kinds = [[f"{c}{k}{c}" for k in range(60)] for c in ("ka", "lo")]
    texts = [" ".join(rng.choices(rng.choice(kinds), k=rng.randrange(5, 80))) for _ in range(300)]
    train = spark.createDataFrame([(t,) for t in texts[:200]], "text string")
    counts = hidden_markov.count_words(train).cache()
    rows = spark.createDataFrame([*enumerate(texts[200:]), (500, None), (500, ""), (501, "never seen"), (None, "ka1ka")], "doc_id long, text string")
    got = hidden_markov.score(rows, counts, hidden_markov.train(train, states=3, passes=1)).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id < 500]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    seen = {w for t in texts[:200] for w in t.split()}
    n = {w: sum(t.split().count(w) for t in texts[:200]) for w in seen}
    total = sum(n.values()) + 200
    for r in held:
        own = texts[200 + r.doc_id].split()
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) + 1, sum(w in seen for w in own) + 1, total)
        assert np.isclose(r.base_score, sum(np.log10((n.get(w, 0) + 1) / (total + len(seen) + 2)) for w in own) + np.log10(201 / (total + len(seen) + 2)))
    assert [(r.n_tokens, r.n_known) for r in got if r.doc_id == 500] == [(1, 1), (1, 1)]
    assert [(r.n_tokens, r.n_known) for r in got if r.doc_id == 501] == [(3, 1)]


def test_odd_pages_take_time_in_proportion_to_their_length():
    # made up: unmatched tags, stray quotes and tags without an end
    begun = time.process_time()
    assert html_text.render("<i>" * 20_000 + "</b>" * 20_000 + "end") == "end"
    assert html_text.render("<p><button>" + "<i>" * 20_000 + "<div></div>" * 20_000 + "end").strip() == "end"
    # quotes pair up across tags, so each three make one, until the last two have no partner
    assert html_text.render("<a \"'>x" * 10_001) == "x" * 3335
    assert html_text.render("a" + "<!x" * 50_000).startswith("a<!x")
    assert time.process_time() - begun < 10
