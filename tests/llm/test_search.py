"""Exact copies, lexical ranking and token alignment against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from batchwise.llm import alignment, exact, lexical

ODD_TEXTS = [None, "", " ", "a", "A", "é É", "x\x85y\xa0z", "it's  we'll\n\n'tis ''s", "<|endoftext|> <s></s><0x41> a", "字🙂 ́　x", "a" * 3000,
             "The cat  sat\ton the mat.", "The cat sat on the mat. " * 50, "ﬁne ① x", "\x00 nul", "▁under _ ▁"]


def test_cuckoo_index_against_a_set():
    draw, index, held = random.Random(5), exact.CuckooIndex(buckets=2), {}
    pool = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    pool += [d[:8] + bytes([i]) * 24 for d in pool[:50] for i in range(6)]  # same mark and buckets, other contents
    for _ in range(40_000):
        digest = draw.choice(pool)
        assert index.find(digest) == held.get(digest, -1)
        if digest in held:
            if draw.random() < 0.4:
                assert index.remove(digest) == held.pop(digest)
        else:
            held[digest] = index.add(digest)
            assert index.digests[held[digest]] == digest
    assert len(index) == len(held) and index.remove(b"12345678") == -1


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("at_once", [4, 200_000])
def test_exact_duplicates(documents, at_once):
    texts = [*ODD_TEXTS, *["Hot copy", "hot COPY"] * 200, *map(str, range(300)), "5", "É é"]
    docs = documents([*enumerate(texts), (None, "a"), (None, "alone"), (3, "a")])
    groups = defaultdict(list)
    for i, text in [*enumerate(texts), (None, "a"), (None, "alone"), (3, "a")]:
        groups[_lower(text)].append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact.exact_duplicates(docs.repartition(5), at_once=at_once).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert exact.exact_duplicates(docs.limit(0)).collect() == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _ranking(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    words = {i: Counter(TERM.findall(_lower(text))) for i, text in docs}
    filled = sum(1 for own in words.values() if own)
    length, held = sum(own.total() for own in words.values()), Counter(t for own in words.values() for t in own)
    rows = set()
    for item, text in items:
        scores = []
        for i, own in words.items():
            m = 100 - 25 + 25 * own.total() * filled // length
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in TERM.findall(_lower(text)))
            scores += [(-score, i)] if score else []
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.mark.parametrize("block_terms", [3, 50_000])
def test_ranking_equals_a_plain_search(spark, documents, block_terms):
    draw = random.Random(8)
    words = ["the", "The", "cat", "x\x85y", "ca", "at", "naïve", "字", "42", "z"]
    rows = [(i, draw.choice([" ", "-", "_\n"]).join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(60)] + [(900 + i, text) for i, text in enumerate(ODD_TEXTS)]
    items = [(1, "the cat, the cat"), (2, "NAÏVE naïve 42"), (3, None), (4, "..."), (5, "unseen"), (6, "x\x85y 字"), (7, "mat a")]
    table = spark.createDataFrame([*items, (1, None), (7, "mat a")], "item_id bigint, text string")
    got = lexical.rank_documents(documents(rows).repartition(4), table, top=5, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == _ranking(rows, items, 5)
    assert lexical.rank_documents(documents([]), table).collect() == []
    assert lexical.rank_documents(documents(rows), table.limit(0)).collect() == []


def _aligned(text: str | None, one, one_bytes, two, two_bytes) -> tuple[list, list, list, list]:
    """Tokens, groups and overlaps of one text, by comparing all tokens with all."""
    a, b = one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text or "")
    if not text or b"".join(one_bytes[i] for i in a) != f" {text}".encode() or b"".join(two_bytes[i] for i in b) != f" {text}".encode():
        return [], [], [], []

    def spans(ids, lengths):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(lengths[i])))
            at = out[-1][1]
        return out

    x, y = spans(a, one_bytes), spans(b, two_bytes)
    shared = sorted({e for _, e in x} & {e for _, e in y})
    groups = [([i for i, (_, e) in zip(a, x) if low < e <= high], [i for i, (_, e) in zip(b, y) if low < e <= high])
              for low, high in zip([0, *shared], shared)]
    links = [(a[i], b[j]) for i, (s, e) in enumerate(x) for j, (t, f) in enumerate(y) if s < f and t < e]
    return a, b, groups, links


@pytest.mark.parametrize("frequent", [0, 5, 1_000_000])
def test_alignment_equals_comparing_all_tokens(documents, tokenizers_dir, frequent):
    one_path, two_path = (os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    one, two = Tokenizer.from_file(one_path), sentencepiece.SentencePieceProcessor(model_file=two_path)
    one.encode_special_tokens = True
    one_bytes, two_bytes = alignment.byte_tokens(one_path)[1], alignment.piece_tokens(two_path)[1]
    draw = random.Random(6)
    texts = [*ODD_TEXTS[:10], *ODD_TEXTS[11:]] + ["".join(draw.choices("abcdetion  'sÉü字\n.,12", k=40)) for _ in range(60)]
    plain = [_aligned(t, one, one_bytes, two, two_bytes) for t in texts]
    held = Counter(link for *_, links in plain for link in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = {}
    for i, (a, b, groups, links) in enumerate(plain):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected[i] = (len(a), len(b), len(groups), len(links), sum(held[link] == most[link[0]] for link in links),
                       sum(held[link] for link in links), hashlib.sha256(written.encode()).hexdigest() if a else "")
    got = alignment.align_corpus(documents(list(enumerate(texts))).repartition(3), one_path, two_path, frequent=frequent)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    assert sum(bool(own[0]) for own in plain) > len(texts) / 2
    for found, (a, b, groups, _) in zip(alignment.Aligner(one_path, two_path).align([t or "" for t in texts]), plain):
        assert len(found.in_groups()[0]) == sum(len(x) * len(y) for x, y in groups)
    assert alignment.align_corpus(documents([]), one_path, two_path).collect() == []
