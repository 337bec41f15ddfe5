"""Quality rules and scores, secrets, shards and neighbours on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm.perplexity import kneser_ney, quality_rules
from keyflow.llm.positive_unlabelled import quality_scores
from keyflow.llm.secret_scan import BASE_RULES, RULES, find_secrets, redacted, trigram_query
from keyflow.llm.sharding import mixture_shards
from keyflow.llm.vector_graph import nearest_neighbours


def test_model_is_a_distribution(spark):
    rng = np.random.default_rng(1)
    counts = rng.zipf(1.3, (4, 4, 4)).clip(1, 50)
    rows = [(a, b, c, int(counts[a, b, c])) for a in range(4) for b in range(4) for c in range(4)]
    model = kneser_ney(spark.createDataFrame(rows, "c1 int, c2 int, c3 int, n long"), ["c1", "c2", "c3"], characters=4)
    sums = [r.s for r in model.groupBy("c1", "c2").agg(F.sum("chance").alias("s")).collect()]
    assert len(sums) == 16 and all(abs(s - 1) < 1e-9 for s in sums)


def test_nonsense_in_any_script_is_more_surprising(spark):
    # Made-up prose of a few words per script, and the same characters in random order.
    rng = random.Random(6)
    rows = []
    for lang, words in {"ru": "дом стоит у тихой реки и старый мост ведёт через воду".split(),
                        "ja": ["今日は", "天気が", "良い", "ので", "公園へ", "行きます", "友達と", "話した"]}.items():
        for i in range(60):
            text = " ".join(rng.choice(words) for _ in range(120))
            rows.append((len(rows), "".join(rng.sample(text, len(text))) if i == 0 else text, lang))
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_repeated=100).collect()
    assert sorted(r.doc_id for r in judged if not r.kept) == [0, 60]


def test_quality_counts_and_verdicts(odd_docs, odd_texts, no_docs):
    rows = {r.doc_id: r for r in quality_rules(odd_docs).collect()}
    for i, text in odd_texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if counts[w] > 1 for k in range(j, j + 3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated)), i
        assert rows[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (rows[i].base_failed and rows[i].kept)
    assert quality_rules(no_docs).count() == 0


def test_bands_keep_clean_texts_beside_copies_and_alone(spark):
    # Made-up prose: one language has a single text, in another most rows are one text.
    rng = random.Random(3)
    syllables = ["ta", "ren", "mo", "li", "sek", "dor", "an", "vi"]
    prose = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(200))
    copied = prose()
    rows = [(0, prose(), "single")] + [(i, copied, "copied") for i in range(1, 60)] + [(i, prose(), "copied") for i in range(60, 75)]
    rows += [(i, prose(), "mixed") for i in range(75, 150)]
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r.doc_id for r in judged if not r.kept] == []


def test_scores_tell_prose_from_noise(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["the", "house", "stood", "near", "a", "quiet", "river", "and"]) for _ in range(80))
    noise = lambda: " ".join(rng.choice(["$$$", "BUY!!", "###", "WIN!!", "%%%"]) for _ in range(80))
    rows = [(i, prose() if i % 4 else noise()) for i in range(600)] + [(None, None), (1000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600, 5)] + [(7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels, F.col("doc_id") % 3 != 1).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in range(600) if i % 3 == 1]
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in held_out]) > 0.95


def test_secrets_and_redaction(spark, odd_docs, no_docs):
    # All credentials here are made up for the test.
    texts = {1: 'é password="hunter2hunter2" token: abc secret=xyz', 2: "AKIA" + "Q" * 16 + " AKIA123", 3: "deadbeef" * 4 + "g" + "ab" * 5,
             4: None, 5: "token=token: abcdefgh", 6: "API_KEY = 'abcdef' PassWD:abcdef", 7: "-----BEGIN RSA PRIVATE KEY-----"}
    found = find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans == {1: [("assign", 2, 26)], 2: [("access", 0, 20)], 3: [("hex", 0, 32)], 4: [], 5: [],
                     6: [("assign", 0, 17), ("assign", 19, 32)], 7: [("pem", 0, 31)]}
    clean = {r.doc_id: r.t for r in found.select("doc_id", redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert clean[1] == 'é [secret]" token: abc secret=xyz' and clean[2] == "[secret] AKIA123"
    assert [r.doc_id for r in find_secrets(odd_docs).where(F.size("spans") > 0).collect()] == [9]
    assert find_secrets(no_docs).count() == 0


def test_many_secrets_in_one_text(spark):
    # Made-up digests and passwords; some overlap as spans of two kinds.
    rng = random.Random(3)
    words = [rng.choice(["é", "token=", "", "x "]) + "".join(rng.choices("0123456789abcdef", k=rng.choice([8, 64, 64]))) for _ in range(20_000)]
    text = "\n".join(words)
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), BASE_RULES)
    row = found.select("spans", redacted(F.col("text"), F.col("spans")).alias("t")).first()
    want = [(m.start(), rank, m.end()) for rank, r in enumerate(BASE_RULES) for m in re.finditer(r.pattern, text)
            if len(m.group(r.group)) >= r.least]
    assert [(s.start, s.rank, s.end) for s in row.spans] == sorted(want)
    clean, at = [], 0
    for start, _, end in sorted(want):
        if start >= at:
            clean += [text[at:start], "[secret]"]
        at = max(at, end)
    assert row.t == "".join(clean) + text[at:]


def test_trigram_queries():
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    assert queries["hex"] == [] and queries["access"] == [[frozenset({"aki", "kia"})]]
    assert frozenset({"tok", "oke", "ken"}) in queries["assign"][0]


def test_shards_are_even_and_mixed(odd_docs, odd_texts, no_docs):
    rows = mixture_shards(odd_docs, 4, rows_per_slice=10).collect()
    assert len(rows) == len(odd_texts)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    hot = Counter(r.shard for r in rows if r.source == "hot")
    assert max(hot.values()) - min(hot.values()) <= 2
    assert mixture_shards(no_docs).count() == 0


def test_small_sources_are_spread(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "'x' text", "if(id % 2 = 0, 'large', concat('s', id)) source")
    small = Counter(r.shard for r in mixture_shards(docs, 8, rows_per_slice=100).where("source != 'large'").collect())
    assert len(small) == 8 and max(small.values()) < 1.5 * min(small.values())


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16))
    points[100:400] = points[100]
    odd = [(9000, None), (9010, [0.0] * 16), (9020, [float("nan")] * 16), (9030, [None] * 16), (None, [1.0] * 16), (9050, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    rows = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, shard_rows=600).collect()
    exact = points.astype(np.float32).astype(float)
    length = np.linalg.norm(exact, axis=1)
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(exact @ exact[q] / length / length[q], 12)
        scores[q] = -2
        found = [r.vec_id for r in sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)]
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:5].tolist()) & set(found))
    assert hits >= 0.95 * 150 and {r.query_id for r in rows} == set(range(0, 1500, 50))
    assert nearest_neighbours(vectors.where("vec_id < 0"), F.lit(True)).count() == 0
