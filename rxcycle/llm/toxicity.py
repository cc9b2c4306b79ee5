"""Toxicity scores by weak supervision.

Many noisy voters look at a text: lexicons of suspicious words, word-stem patterns and layout
patterns. A generative label model estimates from their agreement alone how often each voter
fires on toxic and on clean texts and which voters repeat each other, and turns the votes into a
posterior label. A linear classifier trained on those posteriors scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.llm.hashing import small_batches
from rxcycle.llm.letters import LetterWords
from rxcycle.llm.samples import bounded_sample

#: Stem patterns look at this many first letters of a word.
STEM = 4
#: Layout patterns: a masked word, repeated exclamation marks, an accusation, and shouting.
PATTERNS = (r"\p{L}\*+\p{L}", r"!{2,}", r"(?i)\b(you are|you're|shut up)\b", r"(\b\p{Lu}{3,}\b\W+){3}")


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word stems of every text: text numbers and term hashes."""
    words = LetterWords(column)
    whole = words.hash(words.starts, words.ends)
    stems = words.hash(words.starts, np.minimum(words.starts + STEM, words.ends))
    stems = (stems ^ np.uint64(0x5DEECE66D)).view(np.int64)
    terms = np.concatenate([whole.view(np.int64), stems])
    pairs = pd.DataFrame({"text": np.concatenate([words.texts, words.texts]), "term": terms})
    pairs = pairs.drop_duplicates()
    return pairs["text"].to_numpy(), pairs["term"].to_numpy()


@dataclass
class ToxicityModel:
    """Sorted term hashes with their weights in a logistic classifier."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score_column(self, column: pa.Array) -> np.ndarray:
        total = np.full(len(column), self.bias)
        if len(self.terms):
            texts, terms = text_terms(column)
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            total += np.bincount(texts[known], self.weights[at[known]], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The probability that each row of 0/1 votes is positive, without looking at any label.

    Expectation maximisation fits how often every voter fires on either class. Voters whose
    votes stay correlated once the class is known share their weight, so that ten copies of one
    opinion count about once.
    """
    count = votes.sum(axis=1)
    belief = np.clip(count / max(count.max(), 1), 0.02, 0.98)
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        rates = []
        for share in (belief, 1 - belief):
            rates.append((share @ votes + 0.5) / (share.sum() + 1))
        hit, false = np.clip(rates[0], 1e-4, 1 - 1e-4), np.clip(rates[1], 1e-4, 1 - 1e-4)
        if step % 10 == 9:
            rest = votes - np.outer(belief, hit) - np.outer(1 - belief, false)
            spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
            shared = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
            weight = 1 / np.maximum(shared.sum(axis=0), 1)
        odds = (np.log(prior / (1 - prior)) + votes @ (weight * np.log(hit / false))
                + (1 - votes) @ (weight * np.log((1 - hit) / (1 - false))))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 300,
               decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    w = last = np.zeros(x.shape[1])
    step = 4 * len(x) / max(np.linalg.norm(x.astype(np.float64), 2) ** 2, 1e-9)
    for i in range(rounds):
        ahead = w + i / (i + 3) * (w - last)
        miss = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target
        last, w = w, ahead - step * (x.T @ miss / len(x) + decay * ahead)
    return w[:-1], float(w[-1])


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_documents: int = 8000,
                       max_terms: int = 600, lexicons: int = 24) -> ToxicityModel:
    """Fit on documents whose ``labels.toxic`` is known (0 or 1).

    At most about ``max_documents`` labelled rows, chosen by a hash of ``doc_id``, are used. The
    labels only pick the suspicious terms, at most ``max_terms``, and the share of toxic texts;
    the classifier learns from the label model's posteriors. Without any suspicious term the
    model scores every text alike, below one half.
    """
    known = labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null")
    sample = F.broadcast(bounded_sample(known, "doc_id", max_documents))
    rows = (documents.select("doc_id", "text").join(sample, "doc_id")
            .withColumn("layout", F.array(*[F.coalesce(F.col("text").rlike(p), F.lit(False))
                                            .cast("int") for p in PATTERNS])))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, terms = text_terms(batch.column("text"))
            order = np.argsort(texts, kind="stable")
            offsets = np.searchsorted(texts[order], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), batch.column("layout"),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms[order]))],
                names=["toxic", "layout", "terms"])

    taught = rows.mapInArrow(terms_of, "toxic int, layout array<int>, terms array<long>").persist()
    size, toxic = taught.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max((toxic + 1) / (size + 2), 0.01), 0.5)
    # A suspicious term is far commoner in toxic texts; its score is a one-sided z value.
    counted = (taught.select("toxic", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")))
    z = (F.col("bad") - prior * F.col("n")) / F.sqrt(prior * (1 - prior) * F.col("n"))
    picked = [r.term for r in counted.where((F.col("bad") >= 3) & (F.col("bad") >= 0.8 * F.col("n")))
              .orderBy(z.desc(), "term").limit(max_terms).collect()]
    if not picked:
        taught.unpersist()
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))) - 1e-6)
    table = np.array(sorted(picked), dtype=np.int64)
    found = taught.select("layout", F.array_intersect(
        "terms", F.array(*[F.lit(t) for t in picked])).alias("terms")).toPandas()
    taught.unpersist()
    features = np.zeros((len(found), len(table)), dtype=np.float32)
    for i, terms in enumerate(found["terms"]):
        features[i, np.searchsorted(table, terms)] = 1
    rank = np.searchsorted(table, picked)
    votes = np.stack([features[:, rank[k::lexicons]].max(axis=1) for k in range(min(lexicons, len(rank)))]
                     + list(np.array(found["layout"].tolist(), dtype=np.float32).T), axis=1)
    weights, bias = fit_linear(features, label_posteriors(votes, prior))
    return ToxicityModel(table, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id, score, predicted`` (1 from a score of one half).

    Null and empty texts get the score of a text without any suspicious term. Repeated rows are
    scored each, and other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score_column(batch.column("text")))],
                names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents``, all columns kept, that score below one half."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(model.score_column(batch.column("text")) < 0.5))

    return documents.mapInArrow(keep, documents.schema)
