"""Token alignment against a plain version that compares every two tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm import token_alignment
from rivulet.llm.token_alignment import PIECE_BPE, align, align_tokenizers, byte_level_tokens
from rivulet.llm.tokenizing import BYTE_BPE, tokenizer_file

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    letters = "aeiourstlnéßİ日本Ж🙂ﬁ .,\n\t'1"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 60))) for _ in range(150)]
    return texts + [None, "", " ", "  two  spaces ", "x▁y", "a <s> b </s> <|endoftext|> c", "same same same", "same same same",
                    "The unbelievable harbourmaster reorganised everything. " * 40, "\x00", "don't", "é"]


def brute_force(texts: list[str | None]) -> list[tuple]:
    """Ids from the tokenizers as they are; every pair of tokens is compared."""
    a_model = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_BPE))
    a_bytes = byte_level_tokens(tokenizer_file(BYTE_BPE))
    described, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        pieces = [b_model.id_to_piece(i) for i in b]
        b_parts = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        a_parts = [a_bytes[i] for i in a]
        if not text or b"".join(a_parts) != (" " + text).encode() or b"".join(b_parts) != (" " + text).encode():
            described.append(None)
            continue
        a_ends, b_ends = np.cumsum([len(p) for p in a_parts]).tolist(), np.cumsum([len(p) for p in b_parts]).tolist()
        a_spans, b_spans = list(zip([0, *a_ends], a_ends)), list(zip([0, *b_ends], b_ends))
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if max(s, t) < min(e, f)]
        shown, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            shown.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end)
                                  for ids, spans in ((a, a_spans), (b, b_spans))))
            start = end
        counts.update(links)
        described.append((len(a), len(b), shown, links))
    highest: dict[int, int] = {}
    for (_, y), n in counts.items():
        highest[y] = max(highest.get(y, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (
        d[0], d[1], len(d[2]), len(d[3]), sum(counts[p] == highest[p[1]] for p in d[3]), sum(counts[p] for p in d[3]),
        hashlib.sha256(";".join(d[2]).encode()).hexdigest()) for d in described]


@pytest.mark.parametrize("sent, part", [(1_000_000, 500_000), (60, 500_000), (0, 100)])
def test_matches_brute_force(spark, monkeypatch, sent, part):
    """Also when few or no pairs fit into the table sent to tasks, and when texts are aligned in parts."""
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
    texts = made_up_texts()
    if part != token_alignment.PART:  # the setting reaches the code only where this process runs it
        monkeypatch.setattr(token_alignment, "PART", part)
        local = token_alignment._Aligner(None)
        assert [local.describe(t)[4] for t in texts] == [r[-1] for r in brute_force(texts)]
    rows = [(i, t, "row", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, links int").repartition(3)
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in align_tokenizers(docs).collect()}
    assert found == dict(enumerate(brute_force(texts)))


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a river"), (1, "a river"), (1, "a river"), (2, None)], "doc_id long, text string")
    found = align_tokenizers(docs).collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in found) == [
        ("1", 2, 6), ("1", 2, 6), ("2", 0, 0), ("None", 2, 6)]
    assert align_tokenizers(docs.limit(0)).collect() == []


def test_groups_end_where_both_sides_end():
    draw = np.random.default_rng(2)
    for share in (0.02, 0.3, 0.9):
        ends = np.arange(1, 3000)
        a, b = (np.append(ends[draw.random(len(ends)) > share], 3000) for _ in range(2))
        last_a, last_b, link_a, link_b = align(a, b)
        common = np.intersect1d(a, b)
        assert (a[last_a] == common).all() and (b[last_b] == common).all()
        every = np.union1d(a, b)
        want = set(zip(np.searchsorted(a, every).tolist(), np.searchsorted(b, every).tolist()))
        assert set(zip(link_a.tolist(), link_b.tolist())) == want and len(link_a) == len(want)
