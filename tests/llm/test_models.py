"""Language and toxicity models on held-out texts, nearest vectors and shards by brute force."""

from __future__ import annotations

import random

import numpy as np
from helpers import ODD, documents
from pyspark.sql import functions as F

from rxcycle.llm.language import fit_language_model, identify_language
from rxcycle.llm.nearest import nearest_vectors
from rxcycle.llm.sharding import mixed_shards
from rxcycle.llm.toxicity import drop_toxic, fit_toxicity_model, label_posteriors, score_toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["ção", "lhe", "rão", "os"]}


def sentence(lang: str, rng: random.Random, words: int = 30) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    docs = documents(spark, [sentence(lang, rng) for lang in langs], langs)
    model = fit_language_model(docs.where("doc_id < 200"))
    rows = identify_language(docs.where("doc_id >= 200"), model).collect()
    assert all(r.lang_pred == langs[r.doc_id] and 0.5 < r.score <= 1 for r in rows)
    odd = identify_language(documents(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd[:4]] == [True, True, True, False]
    assert all(0 <= r.score <= 1 for r in odd)
    untaught = fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in identify_language(docs, untaught).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rng = random.Random(2)
    langs = ["cc" if i % 300 == 299 else "aa" if i % 2 else "bb" for i in range(900)]
    docs = documents(spark, [sentence(lang, rng) for lang in langs], langs)
    model = fit_language_model(docs, max_documents=30, max_entries=300)
    assert model.languages == ["aa", "bb", "cc"] and len(model.keys) <= 300
    unseen = documents(spark, [sentence(lang, rng) for lang in SYLLABLES for _ in range(20)])
    rows = identify_language(unseen, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == [lang for lang in SYLLABLES for _ in range(20)]


def test_toxic_texts_are_told_from_clean_ones(spark):
    """The insults are made up for the test."""
    rng = random.Random(2)
    toxic = [int(rng.random() < 0.2) for _ in range(600)]
    texts = []
    for t in toxic:
        words = sentence("aa", rng, 40).split()
        if t:
            words[5:30:8] = rng.sample(["grobnik", "snarfle", "quibbat", "drozzle", "vumpish", "klatter"], 4)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*enumerate(toxic), (10_000, 1), (None, 0)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels.where("doc_id % 3 <> 0"))
    rows = score_toxicity(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.predicted == toxic[r.doc_id] for r in rows]) > 0.97
    kept = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert kept == {r.doc_id for r in score_toxicity(docs, model).where("predicted = 0").collect()}
    odd = score_toxicity(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score < 0.5 for r in odd)
    blank = fit_toxicity_model(docs, labels.where("false"))
    assert score_toxicity(docs, blank).where("predicted = 1").count() == 0


def test_label_model_discounts_copied_voters():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.3
    honest = np.stack([np.where(truth, rng.random(4000) < 0.8, rng.random(4000) < 0.05) for _ in range(5)], 1)
    noise = np.repeat((rng.random(4000) < 0.3)[:, None], 3, axis=1)
    belief = label_posteriors(np.hstack([honest, noise]).astype(np.float32), 0.3)
    assert np.mean((belief > 0.5) == truth) > 0.95


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 24)).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    broken = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24),
              (905, [float("inf")] * 24), (920, [1.0, 2.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, count=5).orderBy("query_id", "rank").collect()
    exact = vectors.astype(np.float64) @ vectors.T.astype(np.float64)
    np.fill_diagonal(exact, -np.inf)
    want = [(q, k + 1, int(n)) for q in range(0, 400, 20)
            for k, n in enumerate(np.lexsort((np.arange(400), -exact[q]))[:5])]
    got = [(r.query_id, r.rank, r.vec_id) for r in found]
    assert len(got) == len(want) and len(set(got) & set(want)) >= 0.9 * len(want)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in found)
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_shards_are_even_and_mixed(spark):
    texts = [*ODD, *(f"text {i % 50}" for i in range(700))]
    rows = mixed_shards(documents(spark, texts), shards=9).join(
        documents(spark, texts).select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == len(texts) and rows["doc_id"].is_unique
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 9 and sizes.max() - sizes.min() <= 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    mixture = rows.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    assert mixed_shards(documents(spark, [])).count() == 0
