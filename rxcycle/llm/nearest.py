"""Nearest neighbours by inner product from one-bit codes.

Vectors are turned by one random rotation, and the signs of the turned components are their
codes. The packed bits and two correction numbers per vector estimate every inner product with a
known error; only vectors whose upper bound reaches the best lower bounds are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task.
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 2_048


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class BitCodes:
    """One-bit codes of row vectors with the numbers that correct their inner products.

    ``norm`` is a vector's length and ``fit`` the cosine between the turned vector and its code.
    """

    def __init__(self, vectors: np.ndarray, turn: np.ndarray) -> None:
        self.size = vectors.shape[1]
        turned = vectors @ turn.T
        self.bits = np.packbits(turned > 0, axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.fit = np.abs(turned).sum(axis=1) / np.sqrt(self.size) / self.norm

    def estimate(self, turned: np.ndarray, part: slice, spread: float) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (queries by rows) and the half width of each row's bound.

        The half width holds for queries of length one.
        """
        signs = np.unpackbits(self.bits[part], axis=1, count=self.size).astype(np.float32) * 2 - 1
        scale = self.norm[part] / self.fit[part]
        products = turned.astype(np.float32) @ signs.T * (scale / np.sqrt(self.size)).astype(np.float32)
        lost = np.sqrt(np.maximum(1 - self.fit[part] ** 2, 0))
        return products, scale * lost * spread / np.sqrt(max(self.size - 1, 1))


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.concatenate(rows["embedding"].to_numpy()).reshape(len(rows), -1).astype(np.float64)


def search_block(names: np.ndarray, vectors: np.ndarray, query_names: np.ndarray,
                 queries: np.ndarray, count: int, spread: float) -> pd.DataFrame:
    """Each query's nearest rows of one block, with exact scores in double precision."""
    turn = rotation(vectors.shape[1])
    codes = BitCodes(vectors, turn)
    lengths = np.linalg.norm(queries, axis=1)
    out = []
    for at in range(0, len(queries), 256):
        these = slice(at, at + 256)
        guess, width = codes.estimate(queries[these] @ turn.T, slice(None), spread)
        slack = np.outer(lengths[these], width).astype(np.float32)
        own = query_names[these, None] == names[None, :]
        low = np.where(own, -np.inf, guess - slack)
        reach = min(count, low.shape[1])
        floor = -np.partition(-low, reach - 1, axis=1)[:, reach - 1]
        query, row = np.nonzero((guess + slack >= floor[:, None]) & ~own)
        score = np.empty(len(row))
        for part in range(0, len(row), 100_000):
            s = slice(part, part + 100_000)
            score[s] = np.einsum("ij,ij->i", vectors[row[s]], queries[these][query[s]])
        order = np.lexsort((names[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        first = np.searchsorted(query, query)
        best = np.arange(len(query)) - first < count
        out.append(pd.DataFrame({"query_id": query_names[these][query[best]],
                                 "vec_id": names[row[best]], "score": score[best]}))
    return pd.concat(out)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20,
                    spread: float = 1.6) -> DataFrame:
    """The ``count`` rows with the largest inner product for every query row.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller ``vec_id``.
    ``vectors`` has ``vec_id`` (a whole number) and ``embedding``. Rows whose vector is null,
    empty, all zero or holds a null or non-finite component take no part, and a query never
    finds rows with its own id. Vectors are compared only with vectors of the same length.
    ``spread`` sets the width of the error bounds in standard deviations of the estimate; wider
    bounds compare more vectors exactly and miss fewer neighbours.

    Blocks of queries meet blocks of candidates, so no task holds more than one block of each.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           "embedding", is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
            .withColumn("dim", F.size("embedding")))
    size, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, query_parts = (max(1, -(-n // block)) for n, block in
                          ((size, CANDIDATE_BLOCK), (asked, QUERY_BLOCK)))
    spot = F.xxhash64("vec_id", F.lit(1))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = (rows.withColumn("block", F.pmod(spot, F.lit(parts)).cast("int"))
            .withColumn("query_block", every(query_parts)).drop("is_query"))
    right = (rows.where("is_query").withColumn("query_block", F.pmod(spot, F.lit(query_parts)).cast("int"))
             .withColumn("block", every(parts)).drop("is_query"))

    def search(data: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(data["vec_id"].to_numpy(), _matrix(data),
                            asking["vec_id"].to_numpy(), _matrix(asking), count, spread)

    cell = ["dim", "block", "query_block"]
    found = (left.groupBy(*cell).cogroup(right.groupBy(*cell))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
