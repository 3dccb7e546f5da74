"""Ranked search, token links and licence notices against plain versions, on
small rows made up for the tests."""

import hashlib
import math
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardlake.llm import licenses, personal_data, search, token_alignment
from wardlake.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, rank string, notice int, held string"
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORDS = "river stone winter ice sea ship shore fire map night Σίσυφος naïve 42 the the the of of and".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    notice = licenses.NOTICES[0][1].title()
    changed = notice.replace("Free Of Charge", "Free Of Any Charge").replace("And Associated", "And")
    found = [prose(i, 5 + 7 * i) for i in range(40)] + [
        None, "", " ", "\n\t", "...", "▁ river", "  two  spaces\n\n\nriver ", "日本語 のテキスト river", "<s> <|endoftext|> stone", "x" * 3000,
        prose(99, 20_000), "Released under the MIT License. " * 3, "Apache License, Version 2.0 / CC BY-NC 4.0", "under the mit",
        f"{prose(1, 30)} {notice}", f"{changed} {prose(2, 9)}", "GNU General Public License, version 3", "the general public of gnu"]
    return found + found[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i < len(texts) - 3 else None, t, "own", i, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)


def pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(x is None, x if x is not None else 0) for x in r])


def plain_ranking(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    held = [(i, Counter(w), len(w)) for i, w in ((i, terms(t)) for i, t in docs) if w]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    documents = Counter(t for _, own, _ in held for t in own)
    for item, text in items:
        found = []
        for i, own, n in held:
            part = 75 + 25 * n * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * part)) for t, times in Counter(terms(text)).items() if t in own)
            if score:
                found.append((-score, i is None, i))
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda r: r[:2] + (r[2] or 0,))[:k], 1))


@pytest.mark.parametrize("k", [1, 4, 20])
def test_ranking_equals_a_score_of_every_document(spark, docs, k):
    items = [(1, "the river"), (2, prose(7, 60)), (3, None), (4, "unknown 42"), (4, "Ice ICE ice shore"), (None, "naïve Σίσυφος")]
    table = spark.createDataFrame([(*i, "own") for i in items], "item_id long, text string, rank string")
    assert in_order(search.search(docs, table, k).collect()) == in_order(plain_ranking(pairs(docs), items, k))


def test_ranking_in_blocks_of_items(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 12)) for i in range(5)], "item_id long, text string")
    whole = in_order(search.search(docs, items, 3).collect())
    monkeypatch.setattr(search, "BLOCK_CHARACTERS", 100)
    assert in_order(search.search(docs, items, 3).collect()) == whole


def plain_links(docs):
    both = token_alignment.Tokenizers(tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES))
    counts, rows = Counter(), []
    for i, text in docs:
        sides = []
        for side in both.sides:
            ids = side.tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids if side is both.sides[0] else side.model.encode(text or "")
            sides.append((ids, np.cumsum([0, *(len(side.bytes[x]) for x in ids)]).tolist(), b"".join(side.bytes[x] for x in ids)))
        (a, at_a, whole_a), (b, at_b, whole_b) = sides
        if not text or {whole_a, whole_b} != {f" {text}".encode()}:
            rows.append((i, [], [], [], []))
            continue
        ends = sorted(set(at_a) & set(at_b))
        groups = ["|".join(",".join(str(x) for x, end in zip(ids, at[1:]) if start < end <= stop) for ids, at, _ in sides)
                  for start, stop in zip(ends, ends[1:])]
        linked = [(x, y) for n, x in enumerate(a) for m, y in enumerate(b) if at_a[n] < at_b[m + 1] and at_b[m] < at_a[n + 1]]
        counts.update(set(linked))
        rows.append((i, a, b, groups, linked))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(i, len(a), len(b), len(groups), len(linked), sum(counts[x] == most[x[0]] for x in linked), sum(counts[x] for x in linked),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, a, b, groups, linked in rows]


@pytest.mark.parametrize("in_a_pass", [4_000_000, 50])
def test_links_equal_a_comparison_of_all_tokens(docs, monkeypatch, in_a_pass):
    monkeypatch.setattr(token_alignment, "PAIRS_IN_A_PASS", in_a_pass)
    short = docs.where("text is null or length(text) < 10000")
    found = token_alignment.link_strength(short, tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert in_order(found.collect()) == in_order(plain_links(pairs(short)))


def test_runs_of_any_length_are_skipped_exactly():
    random = np.random.default_rng(3)
    for share in (0.02, 0.3, 0.9):
        ends = np.arange(1, 3000)
        a, b = (np.unique(np.append(ends[random.random(len(ends)) > share], 3000)) for _ in range(2))
        x, y, closes = token_alignment.links(a, b)
        steps = np.union1d(a, b)
        assert x.tolist() == np.searchsorted(a, steps).tolist() and y.tolist() == np.searchsorted(b, steps).tolist()
        assert closes.tolist() == np.isin(steps, np.intersect1d(a, b)).tolist()


def test_license_phrases_equal_a_search_of_every_place(docs):
    expected = []
    for i, text in pairs(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [(n, label) for label, phrase in licenses.PHRASES for n in range(len(words)) if words[n:n + len(phrase.split())] == phrase.split()]
        expected.append((i, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                         ",".join(sorted({label for _, label in places}))))
    found = licenses.find_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert in_order(found.collect()) == in_order(expected)


def test_license_notices_with_changed_words(docs):
    found = {r["text"]: r for r in licenses.find_licenses(docs).join(docs.select("doc_id", "text"), "doc_id").collect()}
    by_text = {(t or "")[:30]: (r["labels"], r["score"]) for t, r in found.items()}
    notice = licenses.NOTICES[0][1].title()
    assert [r["labels"] for t, r in found.items() if t and t.endswith(notice)] == ["mit"]
    assert by_text[notice[:30]][0] == "mit" and 0.8 <= by_text[notice[:30]][1] < 1
    assert by_text["GNU General Public License, ve"] == ("gpl-3", 1.0)
    assert by_text["the general public of gnu"] == ("", 0.0)
    assert by_text["Apache License, Version 2.0 / "][0] == "apache-2,cc-by-nc"


def test_only_license_windows_become_rows(docs, texts):
    found = licenses.find_licenses(docs)
    rows = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate inline(concat(" in line]
    assert len(rows) == 1 and "filter(transform(" in rows[0]
    nothing = licenses.find_licenses(docs, [], []).collect()
    assert len(nothing) == len(texts) + 1 and {(r["n_base"], r["labels"], r["score"]) for r in nothing} == {(0, "", 0.0)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search.search(none, items).count() == search.search(docs, items.limit(0)).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert token_alignment.link_strength(none, tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)).count() == 0


def test_millions_of_characters_of_addresses_take_seconds():
    # Made-up addresses and account numbers.
    text = "".join(f"mail a{i}@mail.example.com, account {10**9 + i}; " for i in range(60_000))
    begin = time.process_time()
    kinds = [s.kind for s in personal_data.find_spans(text)]
    assert kinds == ["email", "account"] * 60_000 and time.process_time() - begin < 30
