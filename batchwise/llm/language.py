"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language known from labelled
documents gets a raw-content zstandard dictionary made of sample texts; a text is encoded once with
each of them and takes the language of the smallest result. When the runner-up is almost as small,
the decision is marked as unreliable.

Languages with few sample texts have small dictionaries. What size alone does to a result is measured
on the text itself, with a dictionary in no language, and taken out of the comparison.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.llm.sampling import bounded_sample

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_RESULT = "lang_pred string, score double, reliable boolean"


@dataclass(frozen=True)
class LanguageModel:
    """One dictionary per language, and how much smaller the best result must be to be trusted."""

    dictionaries: dict[str, bytes]
    margin: float = 0.005
    slice_chars: int = 16_384


def learn_languages(docs: DataFrame, *, texts_per_language: int = 400, max_text_chars: int = 20_000,
                    dictionary_bytes: int = 64_000, margin: float = 0.005, max_languages: int = 100) -> LanguageModel:
    """Build the dictionaries from the ``text`` and ``lang`` of labelled rows.

    Reads a repeatable sample of about ``texts_per_language`` texts of each language, or of the ``max_languages``
    most frequent ones if there are more. Of a text longer than
    ``max_text_chars`` it takes as many characters from a place that its doc_id draws, which bounds what
    reaches the driver. Rows without a text, language or doc_id teach nothing, nor do languages without a
    single letter. A table without labelled rows gives a model that knows no language.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull())
    places = F.greatest(F.char_length("text") - max_text_chars + 1, F.lit(1))
    part = F.substring("text", (1 + F.pmod(F.xxhash64("doc_id"), places)).cast("int"), F.lit(max_text_chars))
    sample = bounded_sample(usable, "doc_id", "lang", texts_per_language, max_languages)
    sample = sample.select("lang", part.alias("text")).distinct()
    texts: dict[str, list[str]] = {}
    for lang, text in sorted(sample.toLocalIterator(), key=lambda r: (r[0], len(r[1]), r[1])):
        texts.setdefault(lang, []).append(text.lower())
    whole = {lang: " ".join(t) for lang, t in texts.items()}
    return LanguageModel({lang: _spread(text.encode(), dictionary_bytes) for lang, text in whole.items()
                          if _LETTER.search(text)}, margin)


def _spread(data: bytes, room: int, piece: int = 1024) -> bytes:
    """``room`` bytes taken in pieces at even distances, so that all sample texts have a part in it."""
    if len(data) <= room:
        return data
    n = max(1, room // piece)
    return b"".join(data[i * len(data) // n:][: room // n] for i in range(n))


def _in_no_language(data: bytes) -> bytes:
    """The text of a dictionary with its letters exchanged for each other."""
    text = data.decode(errors="ignore")
    letters = sorted(set(_LETTER.findall(text)))
    others = random.Random(1).sample(letters, len(letters))
    return text.translate(str.maketrans(dict(zip(letters, others)))).encode()


def language_column(model: LanguageModel, text: str = "text") -> Column:
    """Struct (lang_pred, score, reliable) for the whole text in column ``text``.

    lang_pred is a language of the model, or ``und`` for a null text or one without letters.
    score, from 0 to 1, is the share that the best dictionary saves against the runner-up, or, in a model of
    one language, against a dictionary in none. reliable
    is false for ``und`` and when score is under the model's margin. Of equal results the first
    language in alphabetical order wins.
    """
    names = sorted(model.dictionaries)

    def identify(texts: pd.Series) -> pd.DataFrame:
        largest = max(model.dictionaries.values(), key=len, default=b"")
        coders = [_coder(model.dictionaries[n], len(largest)) for n in names]
        lengths = [len(model.dictionaries[n]) for n in names]
        neutral = _in_no_language(largest) if len(set(lengths)) > 1 or len(names) == 1 else b""
        plain = {n: _coder(neutral[:n], len(largest)) for n in set(lengths)} if neutral else {}
        return pd.DataFrame([_decide(t, names, coders, lengths, plain, model) for t in texts], columns=["lang_pred", "score", "reliable"])

    return F.pandas_udf(identify, _RESULT)(F.col(text))


def _coder(data: bytes, largest: int) -> zstandard.ZstdCompressor:
    """Greedy search with matches from three bytes on: endings and short words tell languages apart."""
    params = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=4096, dict_size=largest, min_match=3, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False)
    ready = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=ready)


def _decide(text, names, coders, lengths, plain, model):
    if text is None or not names or not _LETTER.search(text):
        return UNKNOWN, 0.0, False
    # slices keep the dictionary in reach of a long text from its first to its last character
    parts = [text[i:i + model.slice_chars].lower().encode() for i in range(0, len(text), model.slice_chars)]
    # each result as it would be if its dictionary were as long as the largest one
    by_length = {n: sum(len(coder.compress(p)) for p in parts) for n, coder in plain.items()}
    fair = {n: by_length[max(by_length)] / size for n, size in by_length.items()}
    sizes = sorted((sum(len(coder.compress(p)) for p in parts) * fair.get(n, 1), name)
                   for coder, n, name in zip(coders, lengths, names))
    score = max(0.0, 1 - sizes[0][0] / (sizes[1][0] if len(sizes) > 1 else by_length[lengths[0]]))
    return sizes[0][1], score, score >= model.margin


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, reliable) for every row of ``docs``."""
    return docs.select("doc_id", language_column(model).alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is found reliably, with their columns unchanged."""
    name = "found"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return docs.withColumn(name, language_column(model)).where(F.col(name)["reliable"]).drop(name)
