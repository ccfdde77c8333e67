"""Shingle-set groups, spelling variants and vector codes against brute force, on small invented rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import queries, set_dedup, spelling, vector_codes

DOCS = "doc_id long, text string, size long, key string, node long, root long, digest string"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(width)))) if len(words) >= width else frozenset([tuple(words)] if words else [])


def similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.fixture(scope="module")
def texts():
    """A family with more and more changed words, copies, short texts, a passage that many texts share, and odd rows."""
    rng = random.Random(5)
    def word():
        return rng.choice(["river", "stone", "cloud", "paper", "lamp"]) + str(rng.randrange(500))

    base = [word() for _ in range(150)]
    family = []
    for i in range(60):
        words = base.copy()
        for at in rng.sample(range(150), i // 5):
            words[at] = word()
        family.append(" ".join(words))
    shared = " ".join(word() for _ in range(40))
    passages = [" ".join([word() for _ in range(rng.randrange(5, 90))] + [shared]) for _ in range(30)]
    chain = [" ".join(f"w{j}" for j in range(i * 2, i * 2 + 40)) for i in range(6)]
    short = ["one", "one two", "ONE  two", "one two three four five", "one two three four five six", "", " \t", None, "x " * 4000]
    out = [(i * 7 % 1009, t) for i, t in enumerate([*family, *passages, *chain, *short, *family[:3], family[0].upper()])]
    return [*out, out[3], out[-1], (None, family[1]), (None, "alone with no id")]


@pytest.mark.parametrize("width", [4, 5])
def test_similar_groups_match_brute_force(spark, texts, width):
    docs = spark.createDataFrame([(i, t, 1, "k", 1, 1, "d") for i, t in texts], DOCS).repartition(5)
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in set_dedup.similar_groups(docs, width=width).collect())
    sets = [shingles(t, width) for _, t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if similar(sets[i], sets[j], 80):
            root[find(j)] = find(i)
    least = {}
    for i, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    want = Counter()
    for i, (doc_id, _) in enumerate(texts):
        group = least.get(find(i)) if sets[i] else doc_id
        want[doc_id, len(sets[i]), group, doc_id == group] += 1
    assert got == want


def test_estimate_follows_similarity():
    rng = np.random.default_rng(1)
    for size, share in ((400, 0.8), (5000, 0.5), (100_000, 0.0)):
        common, a, b = np.split(rng.integers(0, 1 << 63, 3 * size, dtype=np.uint64) * np.uint64(2), 3)
        n = int(2 * share / (1 + share) * size)
        sets = [np.unique(np.r_[common[:n], own[:size - n]]) for own in (a, b)]
        sizes = np.array([float(size)])
        found, used = set_dedup.estimate(*(set_dedup.registers(s)[None] for s in sets), sizes, sizes)
        assert used[0] > 100 and abs(found[0] - share) < 0.15


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(2)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(4, 10))) for _ in range(60)] + ["z" * 700]
    words = []
    for stem in stems:
        words += [stem] * rng.randrange(3, 60)
        for _ in range(6):
            at = rng.randrange(len(stem))
            changed = stem[:at] + rng.choice(["", "a", "É", stem[at] * 2]) + stem[at + 1:]
            words += [changed.capitalize()] * rng.randrange(1, 9)
    rng.shuffle(words)
    rows = [" ".join(words[i:i + 50]) + "-1,x" for i in range(0, len(words), 50)] + [None, "", "123"]
    rows += rows[:2]
    docs = spark.createDataFrame([(t, 1, "m", 2) for t in rows], "text string, n long, word string, m long").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}

    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(w.translate(lower) for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(form.get(f) for f in form.values())


def nearest(points, entries):
    apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.r_[rng.normal(size=(700, 8)), np.repeat(rng.normal(size=(1, 8)), 150, axis=0), rng.integers(-1, 2, (100, 8))].astype(np.float32)
    rows = [(int(i * 37 % 4001), v.tolist(), int(i) % 3 if i % 4 else None, "c") for i, v in enumerate(vectors)]
    odd = [(-5, None, 1, "c"), (-4, [None] * 8, 1, "c"), (-3, [float("nan")] * 8, 1, "c"), (-2, [float("inf")] * 8, None, "c")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    out = vector_codes.vector_codes(table).collect()

    rows.sort(key=lambda r: r[0])
    points = np.split(np.floor(1024 * np.array([r[1] for r in rows])).astype(int), 4, axis=1)
    books = [p[:256].copy() for p in points]
    for part, book in zip(points, books):
        for _ in range(4):
            owner, _ = nearest(part, book)
            for k in np.unique(owner):
                book[k] = part[owner == k].sum(axis=0) // (owner == k).sum()
    found = [nearest(p, b) for p, b in zip(points, books)]
    error, by_label = sum(f[1] for f in found), Counter()
    for r, e in zip(rows, error):
        by_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    want = {r[0]: ("".join(f"{f[0][i]:02x}" for f in found), int(error[i]), by_label[r[2]], digest) for i, r in enumerate(rows)}
    assert {r.vec_id: tuple(r)[1:] for r in out} == want and len(out) == len(rows)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert set_dedup.similar_groups(none).isEmpty()
    assert spelling.spelling_variants(none).isEmpty()
    assert vector_codes.vector_codes(vectors).isEmpty() and vector_codes.vector_codes(vectors.limit(0)).isEmpty()


def test_queries_cover_every_row(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = queries.similar_document_groups(spark, small)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"] and got.count() == docs.count()
    assert got.filter("kept").count() == got.select("component_id").distinct().count()
    codes = queries.embedding_codes(spark, small)
    assert codes.count() == spark.read.parquet(f"{small}/embeddings.parquet").filter("embedding is not null").count()
    assert codes.filter(F.length("code") != 8).isEmpty()
