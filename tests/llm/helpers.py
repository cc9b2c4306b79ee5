"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that operators use inside, to see that the caller's own don't clash with them.
EXTRA = ("row", "hash", "n", "label", "rank", "length", "size")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)


def documents(spark: SparkSession, texts: list, langs: list | None = None,
              ids: list | None = None) -> DataFrame:
    rows = [(i if ids is None else ids[i], text, langs[i] if langs else None,
             None if i % 7 == 3 else f"s{i % 3}", *EXTRA) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
                    for _ in range(words))


#: Null, empty, blank, one word, odd white space, other scripts and one very long text.
ODD = [None, "", " \n\t ", "word", "two words\x1c and", "漢字 ΣΑΣ İx é", "x " * 30_000, "'s don't '"]
