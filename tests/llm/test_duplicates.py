"""Similar documents, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc

import pytest
from helpers import EXTRA, ODD, documents, prose

from rxcycle.llm import decontamination, shingle_join
from rxcycle.llm.components import connected_components
from rxcycle.llm.decontamination import drop_contaminated, find_contamination
from rxcycle.llm.line_dedup import dedup_lines
from rxcycle.llm.shingle_join import shingle_components


def shingles(text: str | None) -> set:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts: list) -> list[tuple[int, int]]:
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(text: str, changes: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("tile", [shingle_join.TILE, 4])
def test_components_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    rng = random.Random(5)
    texts = [*ODD, "Word", "a b c", "A  B\nC", "one two three four five", "one two three four five six"]
    for words in range(5, 12):
        text = prose(40 + words, words)
        texts += [text, f"{text} after", f"before {text}"]
    for base in range(6):
        text = prose(base, 60 + 90 * base)
        # From clearly similar, over pairs on the very edge, to different.
        texts += [text, text.upper(), *(edited(text, k, rng) for k in range(1, 4 + 4 * base))]
    rng.shuffle(texts)
    rows = shingle_components(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute_components(texts)


def test_components_of_odd_tables(spark):
    assert shingle_components(documents(spark, [])).count() == 0
    text = prose(1, 50)
    rows = shingle_components(documents(spark, [text, text, text], ids=[4, 4, None])).collect()
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=str) == [(4, 4), (4, 4), (None, 4)]


def test_connected_components_of_a_long_chain(spark):
    order = list(range(40))
    random.Random(3).shuffle(order)
    edges = [*zip(order, order[1:]), (100, 101), (101, 100), (7, 7), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {*((n, 0) for n in order), (100, 100), (101, 100)}


def brute_wrap(line: str, pair_hash: dict) -> list[str]:
    words = re.findall(r"\s*\S+\s*", line, re.ASCII)
    if len(words) <= 16:
        return [line]
    pairs = [pair_hash[pair] for pair in zip(words, words[1:])]
    starts = [0, *(i + 1 for i in range(4, len(pairs) - 4)
                   if all(pairs[i] < pairs[i + k] for k in range(-4, 5) if k)), len(words)]
    return ["".join(words[i:min(i + 12, end)]) for start, end in zip(starts, starts[1:])
            for i in range(start, end, 12)]


def brute_lines(spark, texts: list) -> list[str | None]:
    """The same rule in plain Python: later three-line windows lose their lines."""
    lines = [re.findall(r"\s*(?:\S+[^\S\n]*)+\s*", t or "", re.ASCII) for t in texts]
    words = [re.findall(r"\s*\S+\s*", line, re.ASCII) for text in lines for line in text]
    pairs = spark.createDataFrame(sorted({p for w in words for p in zip(w, w[1:])}), "a string, b string")
    pair_hash = {(r.a, r.b): r.h for r in pairs.selectExpr("a", "b", "xxhash64(a, b) as h").collect()}
    parts = [[part for line in text for part in brute_wrap(line, pair_hash)] for text in lines]
    seen, out = set(), []
    for text, lines in zip(texts, parts):
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(line.strip() for line in lines[i:i + 3])
            gone |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        out.append("".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
    return out


def test_lines_equal_brute_force(spark):
    passage = "\n".join(prose(90 + i, 9) for i in range(5))
    paragraph = prose(80, 60)
    texts = [*ODD, passage, f"own start\n{passage}\nown end", f"{prose(1, 30)}\n\n{passage}",
             f"{prose(2, 5)}\n{paragraph}\nend", f"{paragraph}\n{prose(3, 40)}", passage,
             "a\nb", "a\nb", f"{passage}\nbetween\n{passage}", "  lead\n x \n\n y\n z"]
    rows = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == brute_lines(spark, texts)
    assert [r.n_removed > 0 for r in rows] == [r.text != t for r, t in zip(rows, texts)]
    assert all(tuple(r[c] for c in EXTRA) == EXTRA for r in rows)
    assert dedup_lines(documents(spark, [])).count() == 0


def test_passages_in_mid_line_are_found_at_any_offset(spark):
    passage = prose(70, 54)
    texts = [f"{prose(100 + i, 20 + i)} {passage} {prose(200 + i, 30)}" for i in range(17)]
    rows = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    for i, row in enumerate(rows[1:], 1):
        assert row.text.startswith(prose(100 + i, 20 + i)) and row.text.endswith(prose(200 + i, 30))
        assert len(texts[i]) - len(row.text) > len(passage) / 2


def brute_tiles(item: list, text: list, shortest: int) -> list[int]:
    """Greedy string tiling as it is defined: mark the longest free common span, again and again."""
    free, tiles = [set(range(len(item))), set(range(len(text)))], []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                size = 0
                while i + size in free[0] and j + size in free[1] and item[i + size] == text[j + size]:
                    size += 1
                best = max(best, (size, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < shortest:
            return tiles
        tiles.append(size)
        free[0] -= set(range(i, i + size))
        free[1] -= set(range(j, j + size))


@pytest.mark.parametrize("many", [decontamination.MANY_PAIRS, 30, 0])
def test_contamination_equals_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(decontamination, "MANY_PAIRS", many)
    rng = random.Random(many)
    items, texts = ([" ".join(rng.choice("aab") for _ in range(rng.randint(0, size))) for _ in range(12)]
                    for size in (25, 40))
    benchmark = decontamination.pa.array(items)
    found = decontamination.SeedIndex(benchmark, 3).covered(decontamination.pa.array(texts), 0.7)
    want = []
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            tiles = brute_tiles(item.split(), text.split(), 3)
            if tiles and sum(tiles) >= 0.7 * len(item.split()):
                want.append((t, i, sum(tiles), len(tiles), max(tiles)))
    assert sorted(map(tuple, found.T.tolist())) == want


def test_repeated_words_need_little_memory(spark):
    texts = decontamination.pa.array(["zero " * 200_000, "one zero " * 50_000])
    index = decontamination.SeedIndex(decontamination.pa.array(["zero " * 1000, "zero one " * 500]), 5)
    tracemalloc.start()
    found = index.covered(texts, 0.6)
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
    assert sorted(map(tuple, found.T.tolist())) == [(0, 0, 1000, 1, 1000), (1, 1, 1000, 1, 1000)]


def test_benchmark_passages_are_found_in_any_order(spark):
    item, other = prose(50, 40), prose(51, 30)
    words = item.split()
    reordered = " ".join([*words[26:], "and", *words[13:26], "then", *words[:13]])
    texts = [*ODD, f"{prose(1, 50)} {item.upper()} {prose(2, 9)}", reordered, prose(4, 300),
             " ".join(words[:12]) + " " + prose(5, 80), other, other]
    benchmark = spark.createDataFrame(
        [(1, item), (2, other), (3, None), (4, ""), (5, "only four words here")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in find_contamination(docs, benchmark).collect()}
    first = len(ODD)
    assert set(found) == {(first, 1), (first + 1, 1), (first + 4, 2), (first + 5, 2)}
    assert found[first, 1].coverage == 1 and found[first, 1].longest == 40
    assert found[first + 1, 1].n_tiles == 3
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {doc for doc, _ in found}
    assert find_contamination(docs, benchmark.where("false")).count() == 0
    assert find_contamination(documents(spark, []), benchmark).count() == 0
