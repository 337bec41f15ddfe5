"""Token counts, periodic runs and lexical search against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from keyflow.llm.lexical_search import best_documents
from keyflow.llm.periodic_runs import periodic_runs
from keyflow.llm.queries import document_runs
from keyflow.llm.token_counts import TokenCounter, token_counts


@pytest.fixture(scope="module")
def made_up_texts(odd_texts):
    """The odd texts and some made up of white space, marks of special tokens and very long words."""
    rng = random.Random(3)
    texts = dict(odd_texts)
    signs = [" ", "  ", "\n", "\t", "a", "b'", "1", "é", "中", "'s", "!", "<|endoftext|>", "　", "\0"]
    texts |= {1000 + k: "".join(rng.choice(signs) for _ in range(rng.randint(1, 50))) for k in range(400)}
    texts |= {2000: "".join(rng.choice("etaoinshr") for _ in range(20_000)), 2001: "=" * 7777, 2002: "abc" * 3000,
              2003: " " * 4000 + "x", 2004: "\n" * 3000, 2005: "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(5000))}
    return texts


def test_token_counts_equal_the_library(spark, made_up_texts, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*made_up_texts.items(), (5, made_up_texts[5])], "doc_id long, text string")
    rows = token_counts(docs, path).collect()
    assert len(rows) == len(made_up_texts) + 1
    for r in rows:
        text = made_up_texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), r.doc_id


def test_texts_longer_than_a_part(vocabularies, monkeypatch):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    monkeypatch.setattr("keyflow.llm.token_counts.TEXT_PART", 50)
    text = "some  words\n and 'll  more, \n \n of them " * 20 + "x" * 200
    assert TokenCounter(path).count([text, text]) == [len(Tokenizer.from_file(path).encode(text).ids)] * 2


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            smaller = any(q % p == 0 and all(words[x] == words[x + p] for x in range(i, i + size - p)) for p in range(1, q))
            if j > i and size >= max(6, 4 * q) and not smaller:
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def periodic_texts():
    """Made-up texts with runs of many periods, side by side, nested and overlapping."""
    rng, texts = random.Random(8), {1: None, 2: "", 3: "\n", 4: "a", 5: "a a a a a a", 6: "a a a a a", 7: "x\ty\x0bx y x y x y"}
    for k in range(10, 200):
        letters, words = rng.choice(["a", "ab", "abc", "abcdefghij"]), []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17]))]
            words += (unit * 9)[:rng.randint(1, 8 * len(unit))]
        texts[k] = " ".join(words)
    return texts


def test_runs_and_their_digests(spark, periodic_texts):
    docs = spark.createDataFrame([*periodic_texts.items(), (5, periodic_texts[5])], "doc_id long, text string").repartition(3)
    rows, digests = periodic_runs(docs).collect(), {r.doc_id: r for r in document_runs(docs).collect()}
    assert len(rows) == len(periodic_texts) + 1
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", periodic_texts[r.doc_id] or "")
        runs = plain_runs(words)
        gone = {i for a, size, q in runs for i in range(a + q, a + size)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), runs, collapsed)
        d = digests[r.doc_id]
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        listed = "".join("%d,%d,%d\n" % x for x in runs)
        assert d.n_runs == len(runs) and (d.start, d.length, d.period) == (best or (None,) * 3)
        assert d.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert (d.runs_sha256, d.collapsed_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed))


def plain_search(texts, items, k):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(low))
    counts = [(i, Counter(terms(t))) for i, t in texts]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, rows = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_all, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(terms(text)) if c[t]), i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_terms", [200_000, 40])
def test_search_equals_scoring_every_document(spark, odd_texts, block_terms, monkeypatch):
    monkeypatch.setattr("keyflow.llm.lexical_search.TEXT_PART", 1000)
    texts = [*odd_texts.items(), *[(500 + k, odd_texts[5]) for k in range(30)], (7, odd_texts[7])]
    items = [(1, odd_texts[20]), (2, odd_texts[5]), (3, None), (4, "nothing!"), (5, "AB ab, Ab"), (6, odd_texts[14]), (7, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 5, block_terms).collect()
    assert sorted(map(tuple, got)) == plain_search(texts, items, 5)


def test_no_rows(spark, no_docs, vocabularies):
    assert token_counts(no_docs, os.path.join(vocabularies, "byte_bpe_50k.json")).count() == 0
    assert document_runs(no_docs).count() == 0
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(no_docs, items).count() == 0
    assert best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
