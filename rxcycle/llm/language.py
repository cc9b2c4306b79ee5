"""Language identification by words first, backing off to character n-grams.

A known word adds its log frequency in each language. An unseen word is scored by its character
n-grams, the longest length first; the first length with a known n-gram decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.llm.hashing import small_batches
from rxcycle.llm.letters import LetterWords
from rxcycle.llm.samples import even_sample

#: Lengths of the character n-grams tried for an unseen word, after the word itself (length 0).
GRAMS = (5, 4, 3, 2, 1)
UNDETERMINED = "und"


def _salted(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of words (size 0) and of n-grams of each length share one table."""
    return (hashes ^ np.uint64(size * 0x9E3779B97F4A7C15 % (1 << 64))).view(np.int64)


def _grams(words: LetterWords, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of the chosen words and the number of each word's n-grams."""
    starts = words.starts[which]
    counts = np.maximum(words.ends[which] - starts - size + 1, 0)
    before = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(starts - before, counts)
    return _salted(words.hash(at, at + size), size), counts


@dataclass
class LanguageModel:
    """Sorted hashes of words and n-grams with their log frequency in each language."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes

    def score_column(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        words = LetterWords(column)
        hashes = _salted(words.hash(words.starts, words.ends), 0)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        scores = np.zeros((len(first), len(self.languages)), dtype=np.float64)
        at, known = self._find(hashes[first])
        scores[known] = self.scores[at[known]]
        unseen = np.flatnonzero(~known)
        for size in GRAMS:
            if not len(unseen):
                break
            grams, counts = _grams(words, first[unseen], size)
            at, known = self._find(grams)
            owner = np.repeat(np.arange(len(unseen)), counts)[known]
            hits = np.bincount(owner, minlength=len(unseen))
            for k in range(len(self.languages)):
                total = np.bincount(owner, self.scores[at[known], k], minlength=len(unseen))
                scores[unseen, k] = total / np.maximum(hits, 1)
            unseen = unseen[hits == 0]
        texts = np.stack([np.bincount(words.texts, scores[which, k], minlength=len(column))
                          for k in range(len(self.languages))], axis=1)
        texts = np.exp(texts - texts.max(axis=1, keepdims=True))
        best = texts.argmax(axis=1)
        lettered = np.diff(words.offsets) > 0
        names = [self.languages[b] if has else UNDETERMINED for b, has in zip(best, lettered)]
        return names, np.where(lettered, 1 / texts.sum(axis=1), 0.0)


def fit_language_model(documents: DataFrame, max_documents: int = 8000,
                       max_entries: int = 400_000) -> LanguageModel:
    """Count words and n-grams per language in rows with ``text`` and ``lang``.

    The model is fitted on at most about ``max_documents`` rows, chosen by a hash of ``doc_id``
    evenly from all languages, and keeps the ``max_entries`` words and n-grams with the largest
    share of any language, so that it fits in every task whatever the size of the table and rare
    languages are learned too. Rows with null text or null language teach nothing.
    """
    taught = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = even_sample(taught, "doc_id", "lang", max_documents).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for lang in batch.column("lang").unique():
                texts = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
                words = LetterWords(texts)
                everything = np.arange(len(words.starts))
                for size in (0, *GRAMS):
                    hashes = (_grams(words, everything, size)[0] if size
                              else _salted(words.hash(words.starts, words.ends), 0))
                    keys, counts = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(keys), pa.string()),
                         pa.array(np.full(len(keys), size, dtype=np.int32)),
                         pa.array(keys), pa.array(counts)], names=["lang", "size", "key", "n"])

    counts = (sample.mapInArrow(count, "lang string, size int, key long, n long")
              .groupBy("size", "key", "lang").agg(F.sum("n").alias("n")))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    entries = (counts.join(F.broadcast(sizes), "lang").groupBy("size", "key")
               .agg(F.sum("n").alias("total"), F.max(F.col("n") / F.col("n_lang")).alias("share"),
                    F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
               .where("total > 1").orderBy(F.desc("share"), "key").limit(max_entries))
    table = (entries.select("size", "key", F.explode("by_lang").alias("lang", "n"))
             .toPandas())
    languages = sorted(table["lang"].unique())
    keys, rows = np.unique(table["key"].to_numpy(dtype=np.int64), return_inverse=True)
    seen = np.zeros((len(keys), len(languages)))
    seen[rows, np.searchsorted(languages, table["lang"])] = table["n"]
    sizes = np.zeros(len(keys), dtype=np.int64)
    sizes[rows] = table["size"]
    for size in (0, *GRAMS):
        part = seen[sizes == size]
        seen[sizes == size] = np.log((part + 0.1) / (part.sum(axis=0) + 0.1 * len(part) + 1))
    return LanguageModel(languages, keys, seen.astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    ``score`` is the probability of the predicted language among the learned ones. A null text
    or one without a letter gives ``und`` with score 0. Repeated rows are scored each, ties go to
    the first language in alphabetical order, and other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, scores = model.score_column(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")
