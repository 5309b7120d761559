"""Operators on small made-up documents, against brute-force versions, exact round trips or known labels.

All texts here are invented for the tests, damaged and abusive ones included.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from storelens.config import shared_dir
from storelens.llm import (
    components,
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    rans,
    shards,
    site_lines,
    token_counts,
    token_files,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud paper lantern garden winter silver engine market letter bridge forest signal copper harbor".split()
ODD = [None, "", "   \n\t ", "one", "one", "a b c d", "é" * 3, "☃ 42 !!", "x" * 50_000, "word " * 20_000]


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "er"]) for _ in range(n))


def documents(spark, texts, langs=None, sources=None):
    rows = [
        (k, t, langs[k] if langs else "en", sources[k] if sources else "site", None) for k, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a row of nulls, and columns named like those that operators add."""
    from pyspark.sql import functions as F

    docs = documents(spark, ODD)
    docs = docs.union(docs.where("doc_id = 3")).union(spark.createDataFrame([(None,) * 5], DOCS))
    return docs.withColumns({"size": F.lit(1), "key": F.lit("k"), "rate": F.lit(2), "kept": F.lit(True), "words": F.lit("w"), "label": F.lit(1)})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (1, 0, 0), (None, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")


def test_odd_rows_keep_their_places(spark, odd, labels):
    n = len(ODD) + 2
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "never said before")], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(odd).count() == n
    assert quality_rules.apply_quality_rules(odd, labels).count() == n
    assert mixing.mixture_rates(odd, labels).count() == n
    assert quality_classifier.classify_quality(odd, labels).where("quality between 0 and 1").count() == n
    assert site_lines.remove_shared_lines(odd).count() >= n
    assert token_files.tokenize_documents(spark, odd).count() == n
    assert decontamination.find_leaks(odd, benchmark).count() == 0


def test_empty_tables(spark, labels):
    none, no_labels = documents(spark, []), labels.limit(0)
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    results = [
        near_duplicates.near_duplicate_groups(none),
        quality_rules.apply_quality_rules(none, no_labels),
        mixing.mixture_rates(none, no_labels),
        quality_classifier.classify_quality(none, no_labels),
        site_lines.remove_shared_lines(none),
        token_files.tokenize_documents(spark, none),
        decontamination.find_leaks(none, benchmark),
        decontamination.find_leaks(none, benchmark.limit(0)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_language_of_unseen_texts(spark):
    german = "der hund und die katze sind nicht im haus aber das kind ist auf der straße".split()
    english = "the dog and the cat are not in the house but the child is on the street".split()
    draw = random.Random(1)
    texts = [" ".join(draw.choices(german if k % 2 else english, k=25)) for k in range(80)]
    docs = documents(spark, [*texts, None, "12 !", "DIE KATZE!!"], ["en", "de"] * 40 + [None] * 3)
    samples = language.learn_samples(docs.where("doc_id < 40"))
    found = docs.select("doc_id", language.predict_language(docs.text, samples).alias("f")).collect()
    expected = {**{k: "de" if k % 2 else "en" for k in range(80)}, 80: "und", 81: "und", 82: "de"}
    assert {r.doc_id: r.f.lang for r in found} == expected
    assert all(0 <= r.f.score <= 1 for r in found)


def test_automaton_parses_into_longest_known_substrings():
    sample = "abracadabra"
    root = language.suffix_automaton(sample)
    for text in ("abra", "cadab", "abrabra", "xabx", "dabrac", "zzz", "brax"):
        phrases, rest = 0, text
        while rest:
            longest = max((n for n in range(1, len(rest) + 1) if rest[:n] in sample), default=1)
            phrases, rest = phrases + 1, rest[longest:]
        assert language.phrase_count(text, root) == phrases, text


def test_automaton_holds_the_words_of_a_sample_once():
    sample = " ".join(f"{a}{b}" for a in WORDS for b in WORDS) + " "
    once, repeated = language.PhraseCounts((("en", sample),)), language.PhraseCounts((("en", sample * 20),))

    def states(root: dict) -> int:
        found, open_states = {id(root)}, [root]
        while open_states:
            new = {id(s): s for s in open_states.pop().values() if id(s) not in found}
            found |= set(new)
            open_states += new.values()
        return len(found)

    assert states(repeated.roots[0]) == states(once.roots[0]) < len(sample)
    assert [repeated[w] for w in ("riverstone", "xriver", "stonecold")] == [once[w] for w in ("riverstone", "xriver", "stonecold")]


def test_growing_the_hash_tree_moves_keys_only_into_the_new_shard(spark):
    tree = shards.topology(8)
    keys = spark.range(20_000)
    placed = keys.select("id", shards.shard_of(keys.id, tree).alias("old"), shards.shard_of(keys.id, shards.grown(tree)).alias("new"))
    rows = placed.collect()
    assert all(r.new in (r.old, 8) for r in rows)
    sizes = np.bincount([r.new for r in rows])
    assert len(sizes) == 9 and sizes.min() > 0.85 * sizes.max()


def test_weight_change_stays_within_the_changed_subtree(spark):
    tree = shards.topology(8)
    heavier = [shards.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in tree]
    keys = spark.range(5_000)
    rows = keys.select(shards.shard_of(keys.id, tree).alias("old"), shards.shard_of(keys.id, heavier).alias("new")).collect()
    moved = [(r.old, r.new) for r in rows if r.old != r.new]
    assert moved and all(new >= 4 for _, new in moved)


def test_slots_have_no_gaps(spark):
    rows = spark.range(5_000).selectExpr("id % 3 as g", "id % 1000 as k")
    found = shards.number_within(rows, "g", ["k"], rows_per_bucket=300).collect()
    for g in range(3):
        slots = sorted(r.slot for r in found if r.g == g)
        assert slots == list(range(len(slots)))


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = (("▁", -2.0), ("▁a", -3.0), ("a", -3.0), ("b", -3.0), ("ab", -6.0), ("ba", -6.0), ("▁ab", -5.0), ("aba", -9.0), ("é", -4.0))
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    reference.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always", split=True)]
    )
    counts, draw = token_counts.TokenCounts(vocabulary), random.Random(2)
    for _ in range(500):
        text = "".join(draw.choices("aabbaé☃x \n\x1c　", k=draw.randrange(25)))
        expected = len(reference.encode(text, add_special_tokens=False).ids)
        assert sum(counts[w] for w in token_counts._WORDS.findall(text)) == expected, text


@pytest.mark.parametrize("n", [1, 127, 128, 70_000, 200_001])
def test_coded_tokens_round_trip(n):
    tokens = np.minimum(np.random.default_rng(n).zipf(1.2, n), 49_000).astype(np.uint32)
    segment = rans.encode(tokens)
    assert (rans.decode(segment) == tokens).all()
    if len(segment.payloads[0]) > 8:
        segment.payloads[0] = bytes([segment.payloads[0][0] ^ 1]) + segment.payloads[0][1:]
        with pytest.raises(ValueError):
            rans.decode(segment)


def test_token_files_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["Don't STOP, J̌ x y's", None, "", *[prose(k) for k in range(20)], "É́ ☃☃a1b22 İ"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row in sorted(token_files.tokenize_documents(spark, documents(spark, texts)).collect()):
        ids = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    return len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)})


def test_text_measures(spark):
    texts = ["a b c d e f g h " * 3, prose(1, 40) + "\n" + prose(1, 40), "x\n\nx\n x\n \n \nx", "A|B #$ <é> AB\x0bCD", None, prose(2), "a " * 30]
    rows = quality_rules.apply_quality_rules(documents(spark, texts), spark.createDataFrame([], "doc_id long, quality int")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated_words(words))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (len(words) < 20 or 100 * expected[-1] > 30 * len(words)) and row.kept == (not row.base_failed)


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 10, 400) for k in (0, 1, 4, 7) for p in (0.0125, 0.05) if k < n * p]
    for k, n, p in cases:
        from pyspark.sql import functions as F

        found = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(found, sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_certified_rule_rejects_noisy_texts_and_spares_good_ones(spark):
    texts = [prose(k, 30) if k % 4 else " ".join(w + "%%%" for w in prose(k, 30).split()) for k in range(2_000)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(2_000)], "doc_id long, quality int")
    rows = quality_rules.apply_quality_rules(documents(spark, texts), labels).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in rows)


def test_rare_stratum_keeps_its_rules_beside_millions_of_other_labels(spark):
    from pyspark.sql import functions as F

    ids = spark.range(2_400_000).withColumnRenamed("id", "doc_id")
    stratum = F.when(F.col("doc_id") % 2_400 == 0, "rare").otherwise("common").alias("stratum")
    measured = ids.select("doc_id", stratum, F.lit(50).alias("n_words"), *[F.lit(0.0).alias(r) for r in quality_rules.RULES])
    found = quality_rules.certified_cutoffs(measured, ids.withColumn("quality", F.lit(1)), quality_rules.Risk()).collect()
    strictest = dict.fromkeys(quality_rules.RULES, 0.02)
    assert {r.stratum: r.cutoffs for r in found} == {"rare": strictest, "common": strictest}


def test_lines_on_many_sites_go(spark):
    texts = [f"{prose(k, 8)}\nAll rights reserved.\n  local footer {k % 2}" for k in range(20)]
    rows = site_lines.remove_shared_lines(documents(spark, texts, sources=[f"s{k % 10}" for k in range(20)]), min_sites=8).collect()
    assert all(r.text == f"{prose(r.doc_id, 8)}\n  local footer {r.doc_id % 2}" and r.n_removed == 1 for r in rows)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(205, 201), (203, 205), (7, 7)]
    found = {r.id: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 120)}, 203: 201, 205: 201}


def brute_groups(texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_sketches_deny_no_similar_sets_and_most_others():
    draw, kept = np.random.default_rng(3), 0
    for size in (1, 7, 40, 300, 5000):
        for drop in (0, size // 8, size // 4, size // 2, size):
            a = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
            b = np.unique(np.concatenate([a[drop:], draw.integers(0, 1 << 63, drop // 3, np.uint64)]))
            shared = len(np.intersect1d(a, b))
            similar = 100 * shared >= near_duplicates.PERCENT * (len(a) + len(b) - shared)
            found = near_duplicates.may_be_similar(near_duplicates.sketch(a), near_duplicates.sketch(b), len(a), len(b))
            assert found or not similar
            kept += found and not similar
    assert kept <= 3


def test_near_duplicates_leave_no_large_tables_behind(spark):
    folder = shared_dir(spark)
    before = set(os.listdir(folder))
    near_duplicates.near_duplicate_groups(documents(spark, [prose(k % 5) for k in range(20)])).collect()
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left and not left & {"shingle-keys", "shingle-sets", "shared-keys", "pairs"}


@pytest.mark.parametrize("long_list", [near_duplicates.LONG_LIST, 2])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
    draw, texts = random.Random(3), [None, "", " ", "one two", "ONE two", "one two three"]
    for k in range(60):
        words = prose(k % 12, draw.choice([6, 7, 9, 12, 20, 60, 150])).split()
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words[draw.randrange(2) :]))
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == brute_groups(texts)


def test_rows_with_null_or_reused_ids_go_only_for_their_texts(spark, scratch):
    a, b, c, d, e, f = (prose(k, 60) for k in range(200, 206))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, d + " more"), (3, e), (None, e), (0, c + " more"), (None, f)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.keep_one_of_each_group(spark, docs, scratch)
    expected = [(None, a), (None, b), (None, f), (0, c + " more"), (1, d), (3, e)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    spark.createDataFrame([(1, f), (2, d)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = decontamination.drop_leaking_documents(spark, spark.createDataFrame([*expected, (1, a)], docs.schema), scratch)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [*expected[:2], *expected[3:4], expected[5], (1, a)]))


def test_exact_and_reworded_benchmark_items_are_found(spark):
    draw = random.Random(4)
    item = " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(30))
    reworded = item.split()
    for k in range(2, 30, 6):
        reworded[k] = "instead"
    texts = [prose(k, 200) for k in range(40)]
    texts[5] = f"{texts[5]} {item.upper()} {prose(99, 90)}"
    texts[9] = f"{prose(98, 45)} {' '.join(reworded)} {texts[9]}"
    texts[11] = f"{texts[11]} {' '.join(item.split()[:6])}"
    benchmark = spark.createDataFrame([("q1", item), ("q2", prose(1_000, 30) + " unique")], "item_id string, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, "q1"), (9, "q1")}


def test_common_words_in_order_are_no_leak(spark):
    apart = (
        "The office moves in May. All capital goods go first, and a list of them hangs in the hall. Our partner in France "
        "sends two lorries, so the way is free by noon. Everything else is packed by Friday, then we meet in Paris."
    )
    texts = [apart, "Everyone knows that the capital of France is Paris today", "Paris", "paris ", None, ""]
    texts += [prose(k, 100) for k in range(40)]
    benchmark = spark.createDataFrame([(1, "the capital of France is Paris"), (2, "Paris"), (3, None)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 2)}


def test_kept_words_must_stand_close_together():
    item = decontamination.Item(0, list(range(100, 120)), [1])
    filler = [7] * 5
    near, apart = [w for k in range(0, 20, 5) for w in [*item.words[k : k + 5], 7]], []
    for k in range(0, 20, 5):
        apart += item.words[k : k + 5] + filler * 6
    assert decontamination.kept_together(item, filler * 9 + near + filler * 9) == 1
    assert decontamination.kept_together(item, apart) <= 0.5
    assert decontamination.kept_together(item, []) == 0


def test_recall_on_reworded_items(spark):
    """Nine in ten items are found again after a fifth of their words was replaced, dropped or added."""
    draw = random.Random(8)
    items = [prose(3_000 + k, draw.randint(14, 60)) for k in range(60)]
    texts = [prose(k, 150) for k in range(300)]
    for k, item in enumerate(items):
        words = []
        for word in item.split():
            words += draw.choices(([word], ["other"], [], [word, "more"]), (80, 7, 6, 7))[0]
        texts[k] = f"{prose(5_000 + k, 70)} {' '.join(words)} {texts[k]}"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert sum((k, k) in found for k in range(60)) >= 54
    assert all(doc == item for doc, item in found)


def test_long_benchmark_items_are_found(spark):
    draw = random.Random(5)
    items = [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n)) for n in (65, 300, 900)]
    reworded = items[1].split()
    for k in range(2, 300, 5):
        reworded[k] = "instead"
    texts = [prose(k, 200) for k in range(200)]
    for k, item in enumerate(items):
        texts[k] = f"{prose(90 + k, 45)} {item} {texts[k]}"
    texts[9] = f"{texts[9]} {' '.join(reworded)}"
    texts[11] = f"{texts[11]} {' '.join(items[2].split()[:300])}"  # a third of an item is no leak
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (9, 1)}
    assert all(r.kept == 1 for r in found if r.doc_id < 3)


def labelled_corpus(spark):
    bad = "junk%%% spam%%% BUY!! NOW!! click&&&".split()
    texts = [prose(k, 40) if k % 3 else " ".join(random.Random(k).choices(bad, k=40)) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    return documents(spark, texts), labels


def test_co_trained_classifier_on_unlabelled_documents(spark):
    rows = quality_classifier.classify_quality(*labelled_corpus(spark)).where("doc_id % 2 = 1").collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in rows) >= 0.97 * len(rows)


def test_stepped_rates_equal_a_plain_loop(spark):
    changes, rows = [[0.5, -0.2, 0.1], [0.9, 0.0, -0.3], [-0.4, 0.3, 0.2]], [(1.0, 0.0, 0.0), (0.2, 0.3, 0.5), (0.0, 0.0, 1.0)]
    table = spark.createDataFrame(rows, "a double, b double, c double")
    found = [r[0] for r in table.select(mixing.stepped_rate(changes, [table.a, table.b, table.c])).collect()]
    for row, rate in zip(rows, found):
        expected = 1.0
        for change in changes:
            expected = max(0.0, expected - sum(c * p for c, p in zip(change, row)))
        assert abs(rate - expected) < 1e-12


def test_mixture_meets_its_targets(spark):
    docs, labels = labelled_corpus(spark)
    table = mixing.mixture_rates(docs, labels, {"clean": 0.9, "low_quality": 0.1, "toxic": 0.0}).collect()
    tokens = [sum(r.rate * r.n_tokens * r.posterior[k] for r in table) for k in range(3)]
    assert min(r.rate for r in table) >= 0
    assert abs(tokens[0] / sum(tokens) - 0.9) < 0.01 and abs(tokens[1] / sum(tokens) - 0.1) < 0.01
    assert all(r.rate > 1 for r in table if r.doc_id % 3)


def test_ids_equal_the_tokenizer_for_any_character():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        settings = f.read()
    whole, ids = Tokenizer.from_str(settings), token_files.TokenIds(settings)
    texts = [f"A{c}{c}b'S 1{c}é'll" for c in map(chr, [*range(1, 0x600), *range(0x1E00, 0x3100), *range(0xAC00, 0xAC20), *range(0x1F600, 0x1F640)])]
    texts += ["<|endoftext|> x<|startoftext|>y <| a|>", "it's don't DON'T ''s", "", "ΣΑΣ Σ İI ŉ Ⱥ", "long words " * 200_000]
    for text in texts:
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_number_signs_are_no_language():
    samples = (("de", "der hund und die katze "), ("en", "the dog and the cat "))
    counts = language.PhraseCounts(samples)
    assert [language.best_language(t, samples, counts)[0] for t in ["½ ② ³", "7 !", "the cat ½"]] == ["und", "und", "en"]


def test_whole_language_query_on_held_out_documents(spark, tmp_path):
    texts = {"en": "the quick river and the old stone bridge", "de": "der schnelle fluss und die alte brücke"}
    rows = [(k, " ".join(random.Random(k).sample(texts[lang].split(), 5)), lang) for k in range(200) for lang in [("en", "de")[k % 2]]]
    rows += [(900, None, "en"), (901, "½ ②", "de"), (None, "the old river", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = language.document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    truth = {k: lang for k, _, lang in rows}
    for row in found:
        assert row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        expected = "en" if row.doc_id is None else truth[row.doc_id] if row.doc_id < 900 else "und"
        assert row.lang_pred == expected and 0 <= row.score <= 1
