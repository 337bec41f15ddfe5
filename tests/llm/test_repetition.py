"""Near duplicates and repeated passages against plain versions over whole texts."""

from keyflow.llm.components import components
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.repeated_bytes import without_repeated_bytes
from keyflow.llm.repeated_phrases import without_repeated_phrases


def cover(parts, size, seen):
    """Places covered by windows that are in ``seen``; the text's windows are added after."""
    starts = {j: parts[j:j + size] for j in range(len(parts) - size + 1)}
    gone = {k for j, w in starts.items() if w in seen for k in range(j, j + size)}
    seen.update(starts.values())
    return gone


def test_repeated_phrases(odd_docs, odd_texts):
    rows = {r.doc_id: r for r in without_repeated_phrases(odd_docs, carry=("n",)).collect()}
    assert set(rows) == set(odd_texts)
    seen = set()
    for i in sorted(odd_texts):
        words = tuple((odd_texts[i] or "").encode().split())
        gone = cover(words, 13, seen)
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone)), i
        assert rows[i].text == (left if gone else odd_texts[i])


def test_repeated_bytes(odd_docs, odd_texts):
    rows = {r.doc_id: r for r in without_repeated_bytes(odd_docs).collect()}
    seen = set()
    for i in sorted(odd_texts):
        data = (odd_texts[i] or "").encode()
        gone = cover(data, 50, seen)
        runs = sum(k - 1 not in gone for k in gone)
        left = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (len(data), len(gone), runs, left), i


def groups(texts, percent=85):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if linked and root[a] < root[b]:
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(odd_docs, odd_texts):
    expected = groups(odd_texts)
    for rows_per_group in (2048, 7):
        found = near_duplicates(odd_docs, group_rows=rows_per_group)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected


def test_rows_without_id_or_with_a_repeated_one(spark):
    text = "a b c d e f g h i j k l m n o p"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect()) == [
        (0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_phrases(docs).collect()) == [(0, 0), (3, 0), (3, 0), (5, 16)]


def test_no_rows(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert without_repeated_phrases(no_docs).count() == 0
    assert without_repeated_bytes(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)}
