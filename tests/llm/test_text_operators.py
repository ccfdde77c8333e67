"""The text operators against brute force, round trips and held-out accuracy, on small invented texts with odd rows."""

import functools
import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import (
    decontamination,
    exact_dedup,
    language_model,
    languages,
    licenses,
    mixing,
    near_dedup,
    passages,
    quality,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, copies long, fp string, score double"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta river stone cloud paper") + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [t.upper() for t in texts[:5]] + [texts[6] + " end", "intro " + texts[7][:300]] + [texts[8]] * 4
    texts += [None, "", " \t\n", "a", "a" * 3000, sentence(rng, 9000), texts[9] * 3, "Ünïcode ßtraße 漢字 " * 20]
    out = [(i * 3 % 101, t, "en", f"s{i % 3}" if i % 5 else None, 7, 7, "x", 0.5) for i, t in enumerate(texts)]
    return [*out, out[4], out[50], (None, texts[3], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def ascii_lower(text):
    return (text or "").encode().lower()


def test_exact_groups_match_brute_force(docs, rows):
    got = exact_dedup.exact_groups(docs).collect()
    assert len(got) == len(rows)
    groups = {}
    for r in rows:
        groups.setdefault(hashlib.sha256(ascii_lower(r[1])).hexdigest(), []).append(r[0])
    for g in got:
        ids = groups[g.text_sha256]
        most = max((i for i in ids if i is not None), default=None)
        assert (g.keep_id, g.group_size, g.kept) == (most, len(ids), g.doc_id == most)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(ascii_lower(r.text) for r in kept.collect()) == sorted({ascii_lower(r[1]) for r in rows})


def test_chunks_join_to_the_text_and_follow_the_content():
    data = random.Random(1).randbytes(200_000)
    parts = exact_dedup.chunks(data)
    assert b"".join(parts) == data and max(map(len, parts)) <= exact_dedup.LONGEST
    assert len(set(parts) & set(exact_dedup.chunks(b"shifted" + data))) > len(parts) // 2


def test_near_groups_match_brute_force(docs, rows):
    got = near_dedup.near_groups(docs).collect()
    assert len(got) == len(rows)
    prints = np.array([g.fp for g in got], np.int64)
    root = list(range(len(got)))
    for _ in got:
        for i in range(len(got)):
            root[i] = min(root[j] for j in np.flatnonzero(np.bitwise_count((prints ^ prints[i]).view(np.uint64)) <= 2))
    for i, g in enumerate(got):
        assert g.component_id == min((h.doc_id for j, h in enumerate(got) if root[j] == root[i] and h.doc_id is not None), default=None)
    kept = near_dedup.drop_near_copies(docs.dropDuplicates())
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_bk_tree_finds_all_neighbours():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (20, 15), dtype=np.uint64)
    values = np.unique(np.concatenate([base, (base[:, None] ^ flips).ravel()]))
    found = {(int(v), int(q)) for v, near in near_dedup.BKTree(values).links(values, 2) for q in near}
    assert found == {(int(a), int(b)) for a in values for b in values if (int(a) ^ int(b)).bit_count() <= 2}


def test_overlap_matches_brute_force(spark, docs, rows):
    long = rows[55][1].split()
    # invented benchmark: shared passages, a short item, an item without words and a null
    items = [(1, " ".join(long[100:140])), (2, " ".join(long[120:133])), (10, "river1"), (11, "..."), (12, None), (None, rows[2][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = decontamination.words_of((text or "").encode())
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    for block_bytes in (1 << 20, 400):  # one pass, and several
        got = decontamination.benchmark_overlap(docs, benchmark, block_bytes=block_bytes).withColumn("hit", decontamination.words_hit())
        assert got.count() == len(rows)
        for g in got.collect():
            words, hit, found = decontamination.words_of((g.text or "").encode()), set(), set()
            for n in {len(w) for w in windows}:
                for i in range(len(words) - n + 1):
                    if tuple(words[i:i + n]) in windows:
                        hit |= set(range(i, i + n))
                        found |= windows[tuple(words[i:i + n])]
            assert (g.n_words, g.hit, g["items"]) == (len(words), len(hit), sorted(str(i) for i in found if i is not None))
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_passages_match_brute_force(docs, rows):
    got = {(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in passages.remove_repeated_passages(docs).collect()}
    seen, expected = {}, set()
    texts = {(r[0], r[1] or "") for r in rows}
    hashes = {(r.doc_id, r.text or ""): r.h for r in docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).collect()}
    for doc, text in sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0, hashes[t])):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (doc, text, i)) != (doc, text, i):
                gone[i:i + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.add((doc, len(data), sum(gone), kept))
    assert got == expected


def test_suffix_array_orders_suffixes():
    rng = random.Random(2)
    for alphabet in (b"ab", b"abcdefgh", bytes(range(256))):
        text = bytes(rng.choice(alphabet) for _ in range(700)) + bytes(108)
        data = np.frombuffer(text, np.uint8)
        wanted = np.arange(len(data)) < 700
        order = passages.suffix_array(data, wanted)
        assert sorted(order.tolist()) == list(range(700))
        heads = [text[i:i + 100] for i in order.tolist()]
        assert heads == sorted(heads)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, int(rng.paretovariate(1) * 20) % 3000), f"s{i % 7}" if i % 7 else None) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "empty"), (901, "", "s1")], "doc_id long, text string, source string")
    first = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    order = ["doc_id", "taken"]
    assert first[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()
    assert len(first) == 902 and (first.taken <= 2 * first["size"]).all()
    by = first.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 0.01 * by.target + 1).all()
    assert abs(by.target.sum() - 1.5 * first["size"].sum()) < 1
    assert {*mixing.mixed_documents(docs).columns} == {*docs.columns, "copies"}


def test_cube_keeps_expected_numbers():
    sizes = list(range(1, 41))
    kept = np.zeros(40)
    for seed in range(400):
        units = [[0.3, s] for s in sizes]
        mixing.cube_sample(units, random.Random(seed), land=True)
        taken = np.array([u[0] for u in units])
        assert set(taken) <= {0.0, 1.0} and abs(taken @ sizes - 0.3 * sum(sizes)) < 3
        kept += taken
    assert abs(kept[:20].mean() / 400 - 0.3) < 0.05


def test_notices_found_with_small_changes(spark):
    cases = [("Released under the MIT License.", ["MIT"]), ("x\nreleased UNDER the mit license\ny", ["MIT"]),
             ("This work is licensed under the GNU General Public License version 3", ["GPL-3.0"]),
             ("the license of the work", []), (None, []), ("", []), ("word " * 5000, [])]
    docs = spark.createDataFrame([(i, t, "old") for i, (t, _) in enumerate(cases)], "doc_id int, text string, notices string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.license_notices(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_notices_of_every_form_found(spark):
    mit = licenses.TEXTS["MIT"][0]
    gpl = """This program is free software; you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation; either version {} of the License, or
        (at your option) any later version."""
    cases = [("Licensed under the MIT License", ["MIT"]), (f"Copyright (c) 2020 A. Writer\n\n{mit}", ["MIT"]),
             (gpl.format(3), ["GPL-3.0"]), (gpl.format(2), ["GPL-2.0"]), (licenses.TEXTS["BSD-3-Clause"][1], ["BSD-3-Clause"]),
             ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.license_notices(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_notices_found_inside_other_text(spark):
    words = "river stone cloud " * 50
    cases = [("Foo 1.2 is released under the MIT License. See the docs.", ["MIT"]),
             (f"{words} released under\nthe MIT License {words}", ["MIT"]),
             (f"{words} {licenses.TEXTS['MIT'][0]} {words} Licensed under CC BY 4.0. {words}", ["CC-BY-4.0", "MIT"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.license_notices(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_grades_are_learned(spark):
    rng = random.Random(6)
    marks = {0: "zzz###", 1: "so-so", 2: "fine"}
    rows = [(i, sentence(rng, 20) + f" {marks[i % 3]}" * 4, i % 3) for i in range(240)] + [(999, None, 1), (1000, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_grades(docs.filter("doc_id < 180"))
    assert (np.diff(model.thresholds) > 0).all()
    got = quality.grade_texts(docs, model).filter("doc_id between 180 and 239").collect()
    assert sum(round(r.expected_grade) == r.grade for r in got) >= 0.9 * len(got)


def test_toxic_terms_are_learned_with_misspellings(spark):
    rng = random.Random(8)
    # invented insults stand for real ones
    rows = [(i, sentence(rng, 30) + (f" you {rng.choice(['blorghead', 'snarfling'])} " if i % 4 == 0 else " ") + sentence(rng, 9), int(i % 4 == 0))
            for i in range(200)]
    model = toxicity.learn_toxicity(spark.createDataFrame([*rows, (1, None, 0), (2, "x", None)], "doc_id long, text string, toxic int"))
    cases = ["you blorgheed", "you snarfling", "a river", None, "", 'they said "blorghead" today']
    got = toxicity.score_strength(spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in got[:5]] == [True, True, False, False, False]
    assert got[5].quoted == 1 and got[5].toxicity < got[1].toxicity


def test_masked_and_swapped_letters_are_found(spark):
    rng = random.Random(10)
    # invented insults stand for real ones; the second is known by its stem only
    rows = [(i, sentence(rng, 30) + (f" {['blorghead', f'snarfl{chr(97 + i // 8)}ng'][i // 4 % 2]} " if i % 4 == 0 else " ") + sentence(rng, 9),
             int(i % 4 == 0)) for i in range(200)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert any(t.endswith("*") for t in model.lexicon.terms)
    # misspelt on purpose
    cases = ["bl0rghead", "blorg*ead", "blroghead", "blogrhead", "sn@rflbng", "snrafldng", "well-known river.stone a1b2"]
    got = toxicity.score_strength(spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [r.exact + r.misspelt for r in got] == [1] * 6 + [0]
    assert [r.toxicity >= 0.5 for r in got] == [True] * 6 + [False]


def test_automaton_matches_edit_distance():
    lexicon = toxicity.Lexicon(["abcab", "cabbage"])

    def near(a, b):
        return a == b or any(a == b[:i] + c + b[i + d:] for i in range(len(b) + 1) for d in (0, 1) for c in ("", *"abceg")) or any(
            a == b[:i] + b[i + 1] + b[i] + b[i + 2:] for i in range(len(b) - 1))

    for word in itertools.chain.from_iterable(map("".join, itertools.product("abc", repeat=n)) for n in (4, 5, 6)):
        assert lexicon.misspelt(word) == (near(word, "abcab") or near(word, "cabbage")), word


def test_languages_and_mixtures(spark):
    rng = random.Random(9)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["kra", "tzu", "ixe"]}  # invented languages

    def speak(lang, n):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))

    rows = [(i, speak(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = languages.learn_languages(spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    cases = [speak("aa", 5), speak("bb", 400), speak("aa", 60) + " " + speak("bb", 20), None, "12 + 3", ""]
    got = languages.identify_languages(spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "aa", "und", "und", "und"]
    assert abs(got[2].mixture["bb"] - 0.25) < 0.05 and got[0].mixture.keys() == {"aa"}


def test_language_model_counts_and_chances(spark, docs, rows):
    got = language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    learned = [ascii_lower(r[1]).split() for r in rows if r[0] is not None and r[0] % 4]
    counts = {}
    for word in itertools.chain.from_iterable(learned):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values()) + len(learned)
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {total}
    expected = sorted((r[0] or -1, len(w := ascii_lower(r[1]).split()) + 1, sum(x in counts for x in w) + 1,
                       round(sum(np.log10((counts.get(x, 0) + 1) / (total + len(counts) + 2)) for x in w)
                             + np.log10((len(learned) + 1) / (total + len(counts) + 2)), 5)) for r in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == expected
    assert all(r.score < 0 for r in got)


def counted_bytes(spark, texts):
    """Byte counts of (text, times) pairs, as they are."""
    counts = {}
    for codes, place in language_model.spelled([t for t, _ in texts], [1] * len(texts)):
        for code, i in zip(codes.tolist(), place):
            counts[code] = counts.get(code, 0.0) + texts[i][1]
    return spark.createDataFrame(list(counts.items()), "code long, n double")


def test_byte_chances_add_up_to_one(spark):
    texts = [(b"abab", 5), (b"abba", 3), *[(b"ab" + bytes([c]), 0) for c in range(256)]]
    model = {r.code: r.score for r in language_model.byte_model(counted_bytes(spark, texts)).collect()}
    after = int.from_bytes(b"\1ab", "big") << 8
    assert abs(sum(10 ** model[after + c] for c in range(256)) - 1) < 1e-5


def test_chances_are_looked_up_in_whole_arrays():
    rng = np.random.default_rng(5)
    codes = np.unique(np.concatenate([rng.integers(-1 << 63, 1 << 63, 5000), np.arange(3000), [-1]]))
    score = -rng.random(len(codes)).astype(np.float32)
    known = np.arange(len(codes)) % 3 > 0
    parts = [(codes[known][i::3], score[known][i::3]) for i in range(3)]
    got = language_model.Chances(parts).of(np.repeat(codes, 2))
    assert np.array_equal(got, np.repeat(np.where(known, score, np.nan), 2), equal_nan=True)
    assert np.isnan(language_model.Chances([]).of(codes)).all()


def mixed_by_hand(learned, scored):
    """Log10 chance of texts of kind 0, from the definition of context-tree weighting, node by node."""
    seen, longer = {}, {}

    def steps(text):
        for i, byte in enumerate(text):
            before = text[:i].rjust(language_model.REACH, b"\0")[::-1][:language_model.REACH]
            context = before[:language_model.NEAR] + b"\0" + before[language_model.NEAR:]
            for bit in range(8):
                yield context, (1 << bit) | byte >> (8 - bit), byte >> (7 - bit) & 1

    for text in learned:
        for context, node, bit in steps(text):
            for depth in range(len(context) + 1):
                seen.setdefault((context[:depth], node), [0, 0])[bit] += 1
                if depth:
                    longer.setdefault((context[:depth - 1], node), set()).add((context[:depth], node))

    def own(key):
        zeros, ones = seen[key]
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def total(key):
        below = longer.get(key)
        return own(key) if below is None else np.logaddexp(own(key), sum(map(total, below))) - math.log(2)

    def one(context, node, depth=0):
        key = context[:depth], node
        if key not in seen:
            return None
        zeros, ones = seen[key]
        mine = (ones + .5) / (zeros + ones + 1)
        deeper = one(context, node, depth + 1) if depth < len(context) else None
        share = math.exp(own(key) - math.log(2) - total(key)) if deeper is not None else 1
        return share * mine + (1 - share) * (deeper or 0)

    def chance(context, node, bit):
        p = one(context, node)
        return .5 if p is None else p if bit else 1 - p

    return [sum(math.log10(chance(*step)) for step in steps(text)) for text in scored]


@pytest.mark.parametrize("most", [1_000_000, 40, 0])
def test_language_model_scores_match_the_definition(spark, monkeypatch, most):
    texts = ["the cat sat on the mat", "The cat ate", "a dog sat on a log", "", None, "Ünï 漢字 cat", "the cog", "the the the the",
             "zebra 123 \0 x", "the cat sat on the log"]
    monkeypatch.setattr(language_model, "HEAD_CODES", most)  # the rest is joined
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(rows, F.col("doc_id") < 6).collect()}
    lines = [language_model.running((t or "").encode().lower().split()) for t in texts]
    assert np.allclose([got[i] for i in range(len(texts))], mixed_by_hand(lines[:6], lines), atol=1e-4)


def test_shuffled_words_score_lower(spark):
    rng = random.Random(12)
    order = "the old miller took his grain down to the river and sold it there before the first snow fell".split()
    texts = [" ".join(order[i:] + order[:i]) for i in (rng.randrange(len(order)) for _ in range(60))]
    mixed = [" ".join(rng.sample(t.split(), len(order))) for t in texts[:10]]
    rows = [*enumerate(texts), *enumerate(mixed, 100)]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id").between(10, 99)).collect()}
    assert all(got[i].score > got[100 + i].score and abs(got[i].base_score - got[100 + i].base_score) < 1e-9 for i in range(10))


def test_long_texts_are_coded_in_pieces(monkeypatch):
    texts, kinds = [b"one two three \n", b"\n", b"four \n"], [1, 0, 2]
    whole = [np.concatenate(x) for x in zip(*language_model.spelled(texts, kinds))]
    monkeypatch.setattr(language_model, "PIECE", 4)
    pieces = [np.concatenate(x) for x in zip(*language_model.spelled(texts, kinds))]
    assert all((a == b).all() for a, b in zip(whole, pieces)) and len(whole[0]) == sum(map(len, texts))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.drop_exact_copies(none).count() == near_dedup.drop_near_copies(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == mixing.mix_sources(none).count() == 0
    assert decontamination.benchmark_overlap(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == licenses.license_notices(none).count() == 0
