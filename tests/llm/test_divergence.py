"""Source divergence against a plain computation, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import divergence

DOCS = "lang string, source string, text string"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def computed(rows, min_docs, top_terms):
    counts, docs, result = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in [[value or "" for value in row] for row in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(UPPER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = {s: shares(c) for (name, s), c in counts.items() if name == lang}
        whole = shares(sum((c for (name, _), c in counts.items() if name == lang), Counter()))
        for source, own in sources.items():
            parts = {
                "pair": [(o, sum(abs(own[t] - p[t]) for t in kept)) for o, p in sources.items() if o != source],
                "term": [(t, own[t] - whole[t]) for t in kept if counts[lang, source][t] and own[t] > whole[t]],
            }
            for part, items in parts.items():
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                items = items[:top_terms] if part == "term" else items
                result |= {(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(items)}
    return result


def test_equals_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 40)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "Étude stone CLOUD naïve river lamp".split() for b in ("", "s", "É", "er", "ing", "X")]
    rows = [(draw.choice(["en", "fr", None]), draw.choice("abcd"), " ".join(draw.choices(words, range(len(words)), k=draw.randrange(40)))) for _ in range(300)]
    rows += [("en", None, None), ("en", "e", ""), ("xx", "a", "rare"), ("xx", "b", "other"), ("yy", "a", "alone"), ("en", "a", "dup dup " * 30)] + [rows[0]] * 5
    docs = spark.createDataFrame(rows, DOCS).withColumns({"term": F.lit("t"), "n": F.lit(1), "block": F.lit(0), "total": F.lit(3)}).repartition(3)
    got = divergence.source_divergence(docs, min_docs=8, top_terms=5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == computed(rows, 8, 5)
    assert divergence.source_divergence(docs.where("lang = 'none'")).collect() == []


def test_equal_subtrees_are_shared_and_walked_once():
    leaves = np.array([[0, 0, 0, 0, 1, 2, 0, 0], [0, 0, 0, 0, 1, 2, 0, 0], [0, 0, 0, 0, 0, 0, 0, 0]])
    roots, levels = divergence.shared_trees(leaves)
    assert roots[0] == roots[1] != roots[2]
    assert [len(children) for children in levels] == [2, 2, 2]
    _, a, b, times = divergence.common_walk(roots[:1], roots[2:], levels)
    assert sorted(zip(a.tolist(), b.tolist(), times.tolist())) == [(0, 0, 6), (1, 0, 1), (2, 0, 1)]
