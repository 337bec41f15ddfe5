"""Encoding and packing against the vocabularies' own libraries."""

import base64
import os
import zlib
from collections import Counter

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm.byte_bpe import decode, encode
from keyflow.llm.packing import Plan, pack

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = {900: "a  b   c\n\n d \n e\t\tf  ", 901: "don't  We'LL 12 3,4 <|endoftext|> ", 902: "x\x1cy\x85z　 w \0 v"}


def test_byte_tokens_equal_tiktoken_and_decode(spark, odd_texts, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts | SPACES
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = decode(encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(texts[r.doc_id] or "") and r.n_tokens == len(ids)
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_packed_pieces_hold_the_documents(spark, odd_texts, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts | SPACES | {910: "ΑΣ ΣΑΣ. Ab, cd. e,. F", 911: "<|STARTOFTEXT|> a<|startoftext|>b"}
    docs = spark.createDataFrame([*texts.items(), (4, texts[4])], "doc_id long, text string")
    rows = pack(docs, path, capacity=512, with_ids=True).collect()
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)[::2 if i == 4 else 1]
        assert b"".join(bytes(r.token_ids) for r in own) == ids.tobytes()
        assert all(r.start == 512 * k and r.ids_crc32 == zlib.crc32(r.token_ids) for k, r in enumerate(own))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) <= 1.05 * sum(r.length for r in rows) / 512 + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=200))
def test_every_plan_is_gapless(lengths):
    plan, seen, ends = Plan(Counter(lengths), 30), Counter(), {}
    places = []
    for n in lengths:
        places.append((n, *plan.place(np.array([n]), np.array([seen[n]]))))
        seen[n] += 1
    for n, sequence, offset in sorted(places, key=lambda x: (x[1][0], x[2][0])):
        assert ends.get(sequence[0], 0) == offset[0]
        ends[sequence[0]] = offset[0] + n
    assert all(e <= 30 for e in ends.values()) and len(ends) == plan.sequences


def test_no_rows(no_docs, vocabularies):
    assert encode(no_docs, os.path.join(vocabularies, "byte_bpe_50k.tiktoken")).count() == 0
    assert pack(no_docs, os.path.join(vocabularies, "word_bpe_49k.json")).count() == 0
