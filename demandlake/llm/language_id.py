"""Language identification: known words first, character n-grams for the rest.

A model holds per-language log frequencies of the most frequent training words
and of their character n-grams. A word the model knows is scored by its own
frequencies; an unseen word by its longest n-grams that are known, falling back
to shorter ones. Scores add up over a whole text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Training reads about this many labelled texts and keeps this many words of each language.
SAMPLE_TEXTS = 8_000
WORDS = 20_000
GRAMS = (4, 3, 2, 1)
UNDETERMINED = "und"
CACHED_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Runs of letters of a text; most are whole blank-separated tokens, which need no pattern."""
    words = []
    for token in text.split():
        if token.isalpha():
            words.append(token)
        else:
            words += _WORD.findall(token)
    return words


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """Languages, and the row of each known word and n-gram in a table of log frequencies per language.

    The rows of the words come first, in order.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[int, dict[str, int]]
    scores: np.ndarray

    def gram_rows(self, word: str) -> list[int]:
        """Rows of the longest n-grams of an unseen word that are known."""
        for n, table in self.grams.items():
            found = [row for row in map(table.get, _grams(word, n)) if row is not None]
            if found:
                return found
        return []


def _log_shares(counts: dict[str, np.ndarray], smooth: float) -> np.ndarray:
    rows = np.stack(list(counts.values())) + smooth
    return np.log(rows / rows.sum(axis=0)).astype(np.float32)


def _model(languages: list[str], by_word: dict[str, np.ndarray], by_gram: dict[int, dict[str, np.ndarray]]) -> LanguageModel:
    tables = [t for t in (by_word, *by_gram.values()) if t]
    starts = np.cumsum([0, len(by_word), *map(len, by_gram.values())]).tolist()
    words, *grams = ({key: at + i for i, key in enumerate(t)} for at, t in zip(starts, (by_word, *by_gram.values())))
    scores = np.concatenate([_log_shares(t, 0.5) for t in tables]) if tables else np.zeros((0, 0), dtype=np.float32)
    return LanguageModel(languages, words, dict(zip(by_gram, grams)), scores)


def fit(texts: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Count words per language over about ``sample`` labelled texts.

    Texts are chosen by their hash, so a refit gives the same model. Rows with a
    null text or language are ignored; without any row the model knows no
    language and every text is undetermined.
    """
    rows = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = min(1.0, sample / max(1, rows.count()))
    rows = rows.where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000))
    words = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = words.groupBy("lang", "word").agg(F.count("*").alias("n")).withColumn("place", place).where(F.col("place") <= WORDS).orderBy("lang", "place").collect()
    languages = sorted({r.lang for r in top})
    place = {name: i for i, name in enumerate(languages)}
    by_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    by_gram = {n: defaultdict(lambda: np.zeros(len(languages))) for n in GRAMS}
    for r in top:
        by_word[r.word][place[r.lang]] += r.n
        for n in GRAMS:
            for g in _grams(r.word, n):
                by_gram[n][g][place[r.lang]] += r.n
    return _model(languages, by_word, by_gram)


class _WordRows(dict):
    """Row of each word in a table of scores; new words wait until ``sums`` scores them together."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__(model.words)
        self.model, self.table = model, model.scores[:len(model.words)]
        self.waiting: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.waiting.append(self.model.gram_rows(word))
        return row

    def sums(self, words: list[str]) -> np.ndarray:
        """Scores of all words of a text, summed per language."""
        places = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        if len(self) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((len(self), self.table.shape[1]), dtype=np.float32)])
        if self.waiting:
            counts = np.array([len(rows) for rows in self.waiting])
            new = np.arange(len(self) - len(counts), len(self))[counts > 0]
            counts = counts[counts > 0]
            if len(counts):
                rows = self.model.scores[np.fromiter(chain.from_iterable(self.waiting), dtype=np.int64, count=counts.sum())]
                self.table[new] = np.add.reduceat(rows, np.cumsum(counts) - counts) / counts[:, None]
            self.waiting = []
        return self.table[places].sum(axis=0, dtype=np.float64)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Add the predicted language and its probability to every row.

    A text without any letter, or null, is ``und`` with score 0. Whole texts are
    read; ties go to the language first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in (lang_out, score_out)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rows = _WordRows(model)
        for batch in batches:
            names, scores = [], []
            for value in batch.column(others.index(text)):
                value = value.as_py()
                words = _words(value.lower()) if value else []
                if not words or not model.languages or not any(map(str.isalpha, words)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                if len(rows) > CACHED_WORDS:
                    rows = _WordRows(model)
                sums = rows.sums(words)
                best = int(sums.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(sums - sums[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*others, lang_out, score_out])

    schema = docs.select(*others).schema.add(lang_out, "string").add(score_out, "double")
    return docs.select(*others).mapInArrow(work, schema)
