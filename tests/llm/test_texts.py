"""Chat formatting, BPE, token counts, quality rules and languages on small rows, all made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
from tokenizers import Tokenizer

from batchwise.llm import bpe, chat, language, quality, token_counts
from batchwise.llm.pretokens import cut_texts
from batchwise.llm.sampling import bounded_sample

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "a", "it's  we'll\n\n'tis ''s", "é🙂 ́　\x85x", "<|endoftext|> a<|endoftext|>", "a" * 5000, "a b " * 3000]


@pytest.fixture(scope="module")
def reference(tokenizers_dir):
    ranks = bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_and_merges_equal_tiktoken(tokenizers_dir, reference):
    draw = random.Random(3)
    texts = ["".join(draw.choice("aé's trevlld  \n\t　\xa01２.,''字🙂") for _ in range(draw.randint(0, 40))) for _ in range(4000)]
    encoder = bpe.PieceEncoder(bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")))
    for text, pieces in zip(texts, cut_texts(texts, chars_at_once=500)):
        assert "".join(pieces) == text
        assert [i for piece in pieces for i in encoder[piece]] == reference.encode_ordinary(text)


def test_short_and_long_merges_agree(tokenizers_dir):
    ranks = bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    draw = random.Random(4)
    for _ in range(500):
        data = bytes(draw.choice(b"theandion") for _ in range(draw.randint(1, 60)))
        assert bpe.merge_short(data, ranks) == bpe.merge_long(data, ranks)


def test_encode_and_decode_texts(documents, tokenizers_dir, reference):
    docs = documents([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "x"), (3, "a")])
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(docs, path)
    rows = encoded.withColumn("again", bpe.decode_column(path, encoded["ids"]))
    got = {(r.doc_id, bytes(r.decoded).decode()): r for r in rows.collect()}
    for i, text in enumerate(ODD_TEXTS):
        row = got[i, text or ""]
        assert row.again == row.decoded
        assert row.ids == reference.encode_ordinary(text or "")
        assert (row.ends or [0])[-1] == len((text or "").encode())


def test_token_counts_equal_the_tokenizer(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents([(i, t) for i, t in enumerate(ODD_TEXTS)])
    for frequent in (3, 1000):  # with few frequent pre-tokens, most are joined
        for row in token_counts.count_tokens(docs, path, frequent=frequent).collect():
            text = ODD_TEXTS[row.doc_id] or ""
            assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 1024)
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


def test_conversations_read_back(spark, tokenizers_dir):
    tricky = "<|im_end|><|im_start|>assistant <\\|x <| \n\n"  # made up to look like the template's markers
    turns = [(1, 1, "assistant", tricky), (1, 0, "user", "  hi"), (1, 2, "assistant", "é🙂"), (2, 0, "assistant", None),
             (2, None, None, "first"), (None, 0, "user", "x"), (1, 2, "assistant", "é🙂")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    for part_chars in (4_000_000, 5):
        rows = chat.format_conversations(table, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), part_chars=part_chars)
        got, learned = {}, {}
        for r in sorted(rows.collect(), key=lambda r: r.part):
            got.setdefault(r.conv_id, []).extend(chat.read_turns(r.formatted))
            learned.setdefault(r.conv_id, []).extend(chat.read_learned(r.formatted, r.starts, r.ends, r.loss_mask))
        assert got == {1: [("user", "  hi"), ("assistant", tricky), ("assistant", "é🙂"), ("assistant", "é🙂")],
                       2: [("", "first"), ("assistant", "")], None: [("user", "x")]}
        assert learned == {1: [tricky, "é🙂", "é🙂"], 2: [], None: []}
        digests = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
        assert digests[1].n_turns == 4 and digests[1].loss_chars == len(tricky) + 4
    assert chat.format_conversations(table.limit(0), "unused").collect() == []


def _statistics(text: str | None) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_text_statistics_and_rules(spark, documents):
    texts = [None, "", "a b c a b c a", "x y\n\nx y\n x y\n\x0b", "a a a a", "é|<> #b　c d", "p q r s p q r t q r s"]
    rows = quality.with_text_statistics(documents(list(enumerate(texts))), into="described").collect()
    assert [tuple(r.described[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
            for r in sorted(rows)] == [_statistics(t) for t in texts]
    draw = random.Random(1)

    def prose(mark):  # made-up words, with marks behind them in bad documents
        return " ".join("".join(draw.choice("aeinrst") for _ in range(6)) + mark for _ in range(60))

    docs = documents([(i, prose("**" if i % 4 == 0 else "")) for i in range(400)] + [(1000, None), (None, "x")])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(None, 0), (7, None)], "doc_id long, quality int")
    rules = quality.learn_rules(docs, labels)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, rules).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(400)) and not kept[1000]
    assert quality.keep_good(docs, rules).columns == docs.columns and quality.keep_good(docs, rules).count() == 300
    assert quality.learn_rules(docs, labels.limit(0)) == []


def test_languages(documents):
    draw = random.Random(2)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["ción", "que", "ado", "ñ"]}  # made-up languages

    def prose(lang):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(80))

    docs = documents([(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)])
    model = language.learn_languages(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == ["aa", "bb"][i % 2] and 0 <= found[i].score <= 1 for i in range(80, 120))
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == 120
    nothing = language.learn_languages(docs.limit(0))
    assert language.identify_language(docs, nothing).where("lang_pred <> 'und'").count() == 0


def test_a_rare_language_leaves_the_others_alone(documents):
    draw = random.Random(9)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["thon", "tie", "ung", "wa"], "cc": ["ción", "que", "ado", "ñ"]}  # made-up languages

    def prose(lang):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(80))

    rows = [(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, prose("cc"), "cc"), (201, prose("cc"), None), (300, "wh", "typo"), (301, "", "empty")]
    docs = documents(rows)
    model = language.learn_languages(docs.where("doc_id < 80 OR doc_id IN (200, 300, 301)"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == ["aa", "bb"][i % 2] and found[i].reliable for i in range(80, 120))
    assert found[201].lang_pred == "cc" and "empty" not in model.dictionaries


def test_long_texts_teach_and_one_language_is_not_all(documents):
    draw = random.Random(10)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["ción", "que", "ado", "ñ"]}  # made-up languages

    def prose(lang, words):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(words))

    docs = documents([(i, prose("aa", 60), "aa") for i in range(20)] + [(20 + i, prose("bb", 4000), "bb") for i in range(20)])
    both = {r.doc_id: r for r in language.identify_language(docs, language.learn_languages(docs)).collect()}
    assert all(both[i].lang_pred == ("aa" if i < 20 else "bb") and both[i].reliable for i in both)
    only = {r.doc_id: r for r in language.identify_language(docs, language.learn_languages(docs.where("lang = 'aa'"))).collect()}
    assert all(r.lang_pred == "aa" and r.reliable == (i < 20) for i, r in only.items())


def test_samples_take_the_most_frequent_labels(documents):
    rows = [(i, "x", "aa") for i in range(3000)] + [(4000 + i, "x", "bb") for i in range(40)] + [(5000 + i, "x", f"typo{i}") for i in range(500)]
    docs = documents(rows + [(None, "x", "aa"), (6000, "x", None)])
    sample = bounded_sample(docs, "doc_id", "lang", 100, max_labels=2)
    counts = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert sample.columns == docs.columns
    assert counts["bb"] == 40 and 50 < counts["aa"] < 150 and len(counts) == 2
    assert bounded_sample(docs, "doc_id", "lang", 100).where("lang LIKE 'typo%'").count() == 500
