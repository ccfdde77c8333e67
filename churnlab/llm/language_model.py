"""Language-model scores by context-tree weighting.

Every text is coded byte by byte and every byte bit by bit.  Each bit has a tree of
contexts: the last 0 to ``REACH`` bytes of the running text, across words, and the
kind of text, such as its language, once ``NEAR`` bytes are known.  A
Krichevsky-Trofimov estimate stands at every node.  A node weighs its own estimate
against those of its longer contexts by how well each codes the corpus, so all
depths are mixed.  The trees are built from counts of all training documents.

A text's kind follows from its words, and naming it is part of the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.samples import labelled_sample
from churnlab.llm.texts import TEXT, stored
from churnlab.session import fresh_path

REACH = 6
NEAR = 2  # bytes of context before the kind of text
DEPTH = REACH + 1
TOP = 2  # contexts up to this length are few, and are finished on the driver
HEAD_WORDS = 150_000
SAMPLE_ROWS = 20_000
KINDS = 255  # a kind is one byte of a code
TELLING_SHARE = 1e-5  # of a sample's words, for a word to tell the kind of a text
HEAD_CODES = 3_000_000  # 20 bytes each
PIECE = 1_000_000  # bytes coded at a time
HELD_CODES = 800_000
END = b"\n"  # the end of a text; words hold no white space


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, for x of 0.5 and more."""
    shifted = x + 8
    series = 1 / (12 * shifted) - 1 / (360 * shifted ** 3) + 1 / (1260 * shifted ** 5)
    whole = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series
    return whole - sum(np.log(x + i) for i in range(8))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov probability of a sequence with these counts, as a natural logarithm."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log-probability of nodes, and the weight of their own estimate against their longer contexts'."""
    own = log_estimate(zeros, ones)
    total = np.logaddexp(own, longer) - np.log(2)
    return total, np.exp(own - np.log(2) - total)


def chance_of_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def running(words: list[bytes]) -> bytes:
    """The text that is scored: a space after every word, then the end."""
    return b" ".join([*words, END])


def spelled(texts: list[bytes], kinds: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts with its context, and the number of its text, about ``PIECE`` bytes at a time.

    The byte itself is the lowest of a code's eight bytes.  The ``NEAR`` bytes before it come next,
    then the kind of text and the bytes before those.  Zeros stand before a text.
    """
    parts, places, sizes, held = [], [], [], 0

    def coded() -> tuple[np.ndarray, np.ndarray]:
        data, n, place = b"\0" + b"".join(parts), np.array(sizes), np.array(places)
        at = np.arange(int(n.sum())) + REACH * np.repeat(np.arange(len(n)), n)
        last = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))[at].astype(np.int64) & ((1 << 8 * (REACH + 1)) - 1)
        near, place = 8 * (NEAR + 1), np.repeat(place, n)
        return last >> near << near + 8 | np.array(kinds)[place] << near | last & ((1 << near) - 1), place

    for i, text in enumerate(texts):
        for start in range(0, len(text), PIECE):
            part = text[start:start + PIECE]
            parts.append(text[max(0, start - REACH):start].rjust(REACH, b"\0") + part)
            places.append(i)
            sizes.append(len(part))
            held += len(part)
            if held >= PIECE:
                yield coded()
                parts, places, sizes, held = [], [], [], 0
    if parts:
        yield coded()


def subtrees(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Mix contexts from ``DEPTH`` up to ``TOP`` for distinct codes that share no context of length ``TOP`` with others elsewhere.

    Returns the chance of each code's eight bits (NaN where no such context was seen in
    training), and the nodes at ``TOP``: key, zeros, ones and weighted log-probability.
    """
    byte, step = codes & 255, np.arange(8)
    node = (1 << step) | (byte[:, None] >> (8 - step))
    bit = (byte[:, None] >> (7 - step)) & 1
    key, leaf = np.unique((codes[:, None] >> 8 << 8 | node).ravel(), return_inverse=True)
    n = np.repeat(counts, 8)
    zeros, ones = (np.bincount(leaf, n * (bit.ravel() == b), len(key)) for b in (0, 1))
    levels, place = [], np.arange(len(key))
    total, one = log_estimate(zeros, ones), chance_of_one(zeros, ones)
    seen = zeros + ones > 0
    for depth in range(DEPTH - 1, TOP - 1, -1):
        short = key & ((1 << 8 * (depth + 1)) - 1)
        key, up = np.unique(short, return_inverse=True)
        zeros, ones, longer = (np.bincount(up, v, len(key)) for v in (zeros, ones, total))
        total, weight = weigh(zeros, ones, longer)
        place = up[place]
        own = chance_of_one(zeros, ones)[place]
        one = np.where(seen, weight[place] * own + (1 - weight[place]) * one, own)
        seen = (zeros + ones > 0)[place]
    chance = np.where(seen, one, np.nan)[leaf].reshape(-1, 8)
    return np.where(bit == 1, chance, 1 - chance), (key, zeros, ones, total)


class Root:
    """The nodes with contexts shorter than ``TOP``: at most 256 * 256 of them."""

    def __init__(self, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, total: np.ndarray):
        self.weight, self.one = [], []
        for depth in range(TOP - 1, -1, -1):
            size = 1 << 8 * (depth + 1)
            at = key & (size - 1)
            zeros, ones, longer = (np.bincount(at, v, size) for v in (zeros, ones, total))
            total, weight = weigh(zeros, ones, longer)
            self.weight.append(np.where(zeros + ones > 0, weight, np.nan))
            self.one.append(chance_of_one(zeros, ones))
            key = np.arange(size)

    def log10_of(self, codes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Logarithm of the chance of each code's byte after its context, from the chances at ``TOP``."""
        byte, step = codes & 255, np.arange(8)
        node = (1 << step) | (byte[:, None] >> (8 - step))
        bit = (byte[:, None] >> (7 - step)) & 1
        for i, depth in enumerate(range(TOP - 1, -1, -1)):
            at = (codes[:, None] >> 8 << 8 | node) & ((1 << 8 * (depth + 1)) - 1)
            weight, own = self.weight[i][at], np.where(bit == 1, self.one[i][at], 1 - self.one[i][at])
            mixed = np.where(np.isnan(chance), own, weight * own + (1 - weight) * chance)
            chance = np.where(np.isnan(weight), np.nan if depth else 0.5, mixed)
        return np.log10(chance).sum(axis=1)


def _arrays(*columns, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names=names)


def telling_words(labelled: DataFrame, text_col: str, kind_col: str, sample_rows: int = SAMPLE_ROWS) -> dict[bytes, int]:
    """Words in common use that hardly occur outside one kind of text, with the kind's number from 1.

    Learned from about ``sample_rows`` labelled texts at most.  Kinds beyond the ``KINDS`` most frequent have no number.
    """
    sample = labelled_sample(labelled, text_col, kind_col, sample_rows)
    names = [r.label for r in sample.groupBy("label").count().orderBy(F.desc("count"), "label").limit(KINDS).collect()]
    if not names:
        return {}
    uses = sample.select(F.array_position(F.array(*map(F.lit, names)), F.col("label")).alias("kind"),
                         F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word"))
    counted = stored(uses.filter("kind > 0 and word <> ''").groupBy("word", "kind").agg(F.count("*").alias("n")))
    least = TELLING_SHARE * (counted.agg(F.sum("n")).first()[0] or 0)
    words = counted.groupBy("word").agg(F.sum("n").alias("n"), F.max(F.struct("n", "kind")).alias("most"))
    told = words.filter((F.col("most.n") >= 0.9 * F.col("n")) & (F.col("n") >= least)).select("word", "most.kind")
    return {r.word.encode(): r.kind for r in told.collect()}


def kind_of(words: list[bytes], telling: dict[bytes, int]) -> int:
    """The kind that most of a text's telling words speak for; zero if it has none."""
    votes = Counter(filter(None, map(telling.get, words)))
    return max(votes, key=lambda k: (votes[k], -k), default=0)


def count_words(texts: DataFrame, telling: dict[bytes, int]) -> DataFrame:
    """From ``text`` bytes and ``learn`` to every distinct ``word`` and its count ``n`` in the texts to learn from.

    The ends of texts are counted for each kind, as ``END`` and the kind's byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            made = _arrays(pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64()), names=["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                words = (text.as_py() or b"").lower().split()
                words.append(END + bytes([kind_of(words, telling)]))
                counts.update(words if learn else dict.fromkeys(words, 0))
                if len(counts) > 500_000:
                    yield out()
        yield out()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def tally(codes: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of ``n`` (or the number) of each."""
    if n is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    return codes[first], np.diff(first, append=len(codes)) if n is None else np.add.reduceat(n, first) if len(n) else n


def count_bytes(texts: DataFrame, telling: dict[bytes, int]) -> DataFrame:
    """From ``text`` bytes and ``learn`` to every distinct ``code`` and its count ``n`` in the texts to learn from.

    A task sums up its codes before they are shuffled, and holds about ``HELD_CODES`` of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            codes, n = map(np.concatenate, zip(*held))
            held.clear()
            return tally(codes, n)

        def out() -> Iterator[pa.RecordBatch]:
            whole = _arrays(*merged(), names=["code", "n"])
            yield from (whole.slice(i, 100_000) for i in range(0, len(whole), 100_000))

        for batch in batches:
            texts_of: dict[bool, tuple[list, list]] = {True: ([], []), False: ([], [])}
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                words = (text.as_py() or b"").lower().split()
                lines, kinds = texts_of[learn]
                lines.append(running(words))
                kinds.append(kind_of(words, telling))
            for learn, (lines, kinds) in texts_of.items():
                for codes, _ in spelled(lines, kinds):
                    distinct, n = tally(codes)
                    held.append((distinct, n * learn))
                    if sum(len(c) for c, _ in held) > 2 * HELD_CODES:
                        held.append(merged())
                        if len(held[0][0]) > HELD_CODES:
                            yield from out()
        if held:
            yield from out()

    return texts.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").cast("double").alias("n"))


def byte_model(counted: DataFrame) -> DataFrame:
    """From ``code`` and ``n`` to ``code``, ``n`` and ``score``: the log10 chance of every byte that occurs after its context."""
    tail = F.shiftright("code", 8).bitwiseAND((1 << 8 * TOP) - 1)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # whole contexts of length TOP; they come in order, so a part ends where one does
        held: list[np.ndarray] = [np.empty(0, np.int64), np.empty(0)]

        def out(codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            if len(codes):
                chance, (key, zeros, ones, total) = subtrees(codes, n)
                listed = pa.ListArray.from_arrays(np.arange(0, 8 * len(codes) + 1, 8, dtype=np.int32),
                                                  pa.array(chance.astype(np.float32).ravel()))
                none = pa.nulls(len(codes), pa.float64())
                names = ["code", "n", "chance", "key", "zeros", "ones", "total"]
                yield _arrays(codes, n, listed, pa.nulls(len(codes), pa.int64()), none, none, none, names=names)
                yield _arrays(pa.nulls(len(key), pa.int64()), pa.nulls(len(key), pa.float64()), pa.nulls(len(key), listed.type),
                              key, zeros, ones, total, names=names)

        for batch in batches:
            held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            if len(held[0]) > 200_000:
                short = held[0] >> 8 & ((1 << 8 * TOP) - 1)
                cut = int(np.searchsorted(short, short[-1]))
                yield from out(held[0][:cut], held[1][:cut])
                held = [h[cut:] for h in held]
        yield from out(*held)

    path = fresh_path(counted.sparkSession, "byte_trees")  # packed columns take a third of a checkpoint's room
    (counted.withColumn("tail", tail).repartition("tail").sortWithinPartitions("tail").select("code", "n")
     .mapInArrow(trees, "code long, n double, chance array<float>, key long, zeros double, ones double, total double").write.parquet(path))
    grown = counted.sparkSession.read.parquet(path)
    short = F.col("key").bitwiseAND((1 << 8 * TOP) - 1)  # at most 65,536 rows
    top = grown.filter("key is not null").groupBy(short.alias("key")).agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("total")).orderBy("key").toPandas()
    root = Root(*(top[c].to_numpy() for c in ("key", "zeros", "ones", "total")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy()
            chance = batch.column(2).flatten().to_numpy().astype(float).reshape(-1, 8)
            yield _arrays(codes, batch.column(1), root.log10_of(codes, chance), names=["code", "n", "score"])

    return grown.filter("code is not null").select("code", "n", "chance").mapInArrow(finish, "code long, n double, score double")


class Chances:
    """Scores of codes in a hash table that looks up whole arrays."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]]):
        size = sum(len(codes) for codes, _ in parts) * 5 // 3 + 1
        self.codes, self.scores = np.zeros(size, np.int64), np.full(size, np.nan, np.float32)
        for codes, scores in parts:
            self._add(codes, scores)

    def _add(self, codes: np.ndarray, scores: np.ndarray) -> None:
        at = self._home(codes)
        while len(codes):
            free = np.flatnonzero(np.isnan(self.scores[at]))
            self.codes[at[free]] = codes[free]  # of several codes for a place the last one gets it
            won = free[self.codes[at[free]] == codes[free]]
            self.scores[at[won]] = scores[won]
            rest = np.ones(len(codes), bool)
            rest[won] = False
            codes, scores, at = codes[rest], scores[rest], (at[rest] + 1) % len(self.codes)

    def _home(self, codes: np.ndarray) -> np.ndarray:
        mixed = codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        return (mixed * np.uint64(len(self.codes)) >> np.uint64(32)).view(np.int64)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The score of every code, NaN for those not in the table."""
        at = self._home(codes)
        found = self.scores[at]
        left = np.flatnonzero((self.codes[at] != codes) & ~np.isnan(found))
        at = at[left]
        while len(left):
            at = (at + 1) % len(self.codes)
            score = self.scores[at]
            found[left] = score
            on = (self.codes[at] != codes[left]) & ~np.isnan(score)
            left, at = left[on], at[on]
        return found


def _frequent(counted: DataFrame, most: int) -> int:
    """The smallest count ``n`` that at most ``most`` rows reach."""
    sizes = counted.filter("n > 0").groupBy("n").count().orderBy(F.desc("n"))
    total, least = 0, None
    for row in sizes.toLocalIterator():
        total += row["count"]
        if total > most:
            break
        least = int(row.n)
    return 1 << 62 if least is None else least


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                kind_col: str | None = None) -> DataFrame:
    """Log10 probability of every text as running bytes: its words, A-Z lower-cased, with a space after each, then one end.

    Learns from the rows for which ``learn`` holds.  ``kind_col`` labels kinds of text that differ in their words, such as
    languages; it is read of a sample of those rows only, and scores depend on the text alone.  Returns one row per input row: the
    id, ``learned``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training), ``n_bytes`` (spelled,
    with one separator a token), ``train_tokens``, ``base_score`` (word frequencies with
    one added), ``score`` and ``bits_per_byte``.  A null text is empty and has only its end.
    """
    texts = docs.select(F.col(f"`{text_col}`").cast("binary").alias(TEXT), F.coalesce(learn, F.lit(False)).alias("learned"),
                        F.col(f"`{id_col}`").alias("id"))
    telling = {} if kind_col is None else telling_words(docs.filter(learn), text_col, kind_col)
    counted = stored(count_words(texts.select(TEXT, "learned"), telling))
    is_end = F.expr("substring(word, 1, 1)") == F.lit(END)
    words = counted.filter(~is_end)
    total = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    ends = {r.word[1]: r.n for r in counted.filter(is_end).collect()}  # one a kind
    n_ends = sum(ends.values())
    train_tokens, distinct = (total.n or 0) + n_ends, total.distinct + (n_ends > 0)
    naming = {kind: float(np.log10((n + 0.5) / (n_ends + 0.5 * len(ends)))) for kind, n in ends.items()}
    chances = stored(byte_model(count_bytes(texts.select(TEXT, "learned"), telling)))
    often = F.col("n") >= _frequent(chances, HEAD_CODES)
    common = chances.filter(often).select("code", F.col("score").cast("float")).toArrow()
    table = docs.sparkSession.sparkContext.broadcast(
        Chances([(part.column(0).to_numpy(), part.column(1).to_numpy()) for part in common.to_batches()]))
    del common
    head = words.filter(F.col("n") >= _frequent(words, HEAD_WORDS)).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((dict(zip(head.word.map(bytes), range(len(head)))), head.n.to_numpy()))
    id_type = texts.schema["id"].dataType.simpleString()
    names = ["row", "id", "learned", "word", "n", "bytes", "known", "base", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # frequent bytes and words are summed up here; of the others a row each goes on to be joined
        number, counts = shared.value
        base = np.log10(counts + 1.0)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            sums, rare_row, rare_word, rare_n, lines, kinds = [], [], [], [], [], []
            for text in batch.column(0):
                row += 1
                words = (text.as_py() or b"").lower().split()
                lines.append(running(words))
                kinds.append(kind_of(words, telling))
                tokens = Counter(words)
                places = np.fromiter((number.get(w, -1) for w in tokens), np.int64, len(tokens))
                n = np.fromiter(tokens.values(), np.int64, len(tokens))
                for word, times, place in zip(tokens, n.tolist(), places.tolist()):
                    if place < 0:
                        rare_row.append(row)
                        rare_word.append(word)
                        rare_n.append(times)
                at, times = places[places >= 0], n[places >= 0]
                sums.append((row, b"\n%d" % row, len(words) + 1, len(lines[-1]), int(times.sum()) + (n_ends > 0),
                             float(times @ base[at]) + float(np.log10(n_ends + 1))))
            score = np.array([naming[k] for k in kinds])
            first_row = row - len(lines) + 1
            for codes, place in spelled(lines, kinds):
                chance = table.value.of(codes)
                rare = np.flatnonzero(np.isnan(chance))
                rare_row.extend((place[rare] + first_row).tolist())
                rare_word.extend(b"\t%d" % code for code in codes[rare].tolist())
                chance[rare] = 0
                score += np.bincount(place, chance, len(lines))
            rare_n.extend([1] * (len(rare_row) - len(rare_n)))
            rows, keys, n, size, known, first = map(list, zip(*sums)) if sums else [[]] * 6
            yield _arrays(pa.array(rows, pa.int64()), batch.column(2), batch.column(1), pa.array(keys, pa.binary()),
                          pa.array(n, pa.int64()), pa.array(size, pa.int64()), pa.array(known, pa.int64()),
                          pa.array(first, pa.float64()), pa.array(score, pa.float64()), names=names)
            none = len(rare_row)
            yield _arrays(pa.array(rare_row, pa.int64()), pa.nulls(none, batch.column(2).type), pa.nulls(none, pa.bool_()),
                          pa.array(rare_word, pa.binary()), pa.array(rare_n, pa.int64()), pa.nulls(none, pa.int64()),
                          pa.nulls(none, pa.int64()), pa.nulls(none, pa.float64()), pa.nulls(none, pa.float64()), names=names)

    parts = texts.mapInArrow(run, f"row long, id {id_type}, learned boolean, word binary, n long, bytes long, known long, "
                                  "base double, score double")
    looked = words.select("word", F.col("n").alias("seen"), F.lit(None).cast("double").alias("chance")).unionByName(
        chances.filter(~often).select(F.concat(F.lit("\t"), F.col("code").cast("string")).cast("binary").alias("word"),
                                      F.lit(None).cast("long").alias("seen"), F.col("score").alias("chance")))
    whole = F.col("learned").isNotNull()
    joined = parts.join(looked, "word", "left").select(
        "row", "id", "learned", "bytes", F.when(whole, F.col("n")).alias("n"),
        F.when(whole, F.col("known")).otherwise(F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.when(whole, F.col("base")).otherwise(F.col("n") * F.log10(F.col("seen") + 1.0)).alias("base"),
        F.coalesce("score", "chance").alias("score"))
    summed = joined.groupBy("row").agg(F.max("id").alias(id_col), F.max("learned").alias("learned"),
                                       *[F.sum(c).alias(c) for c in ("n", "bytes", "known", "base", "score")])
    floor = float(np.log10(train_tokens + distinct + 1))
    return summed.select(id_col, "learned", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
                         F.col("bytes").alias("n_bytes"), F.lit(train_tokens).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n") * floor).alias("base_score"), "score",
                         (-F.col("score") / F.col("bytes") * float(np.log2(10))).alias("bits_per_byte"))
