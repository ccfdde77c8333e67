"""Remove repeated passages with suffix arrays over the places where texts may agree.

Every string of ``LENGTH`` bytes is filed under the smallest hash among its byte
k-grams, so equal strings meet in one shard wherever they stand.  Neighbouring
strings under the same k-gram form a stretch.  Stretches that are equal as a whole
are settled by their hashes.  Where stretches of a shard only partly agree, their bytes
are fetched and a suffix array finds the strings they share: suffixes that are
smaller than their successors are sorted directly, the rest are induced by scanning
the buckets, and common prefixes of neighbours tell which strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.texts import with_text_hash

LENGTH, GRAM = 100, 24
PART_BYTES = 4_000_000
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_SMALLEST = -(1 << 63)


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of every ``GRAM`` consecutive bytes."""
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    n = len(data) - GRAM + 1
    out = words[:n] * _MIX[0]
    for offset, mix in zip(range(8, GRAM, 8), _MIX[1:]):
        out ^= out >> np.uint64(29)
        out += words[offset:offset + n]
        out *= mix
    return out ^ (out >> np.uint64(32))


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """Shard, hash of the content, start and number of strings of every stretch of a text."""
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    hashes = gram_hashes(data)
    least = running_minimum(hashes, LENGTH - GRAM + 1)
    # a new stretch begins where another k-gram is the smallest, be it an equal one further on
    edge = np.flatnonzero((least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])) + 1
    start = np.concatenate([[0], edge])
    count = np.diff(np.append(start, len(least)))
    last = count + LENGTH - 1 - GRAM
    content = count.astype(np.uint64)
    for offset in range(0, 2 * LENGTH - 2 * GRAM + GRAM, GRAM - 4):
        content = (content ^ hashes[start + np.minimum(offset, last)]) * _MIX[0]
        content ^= content >> np.uint64(31)
    return least[start], content, start, count


def suffix_array(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted suffixes in order of their first ``LENGTH`` bytes at least.

    ``data`` needs ``LENGTH`` + 8 bytes after the last wanted place.  A suffix is sorted directly if its first byte is no
    larger than the next; any other follows from its successor.
    """
    direct = np.ones(len(data), bool)
    direct[:-1] = data[:-1] <= data[1:]
    needed = wanted.copy()
    at = np.flatnonzero(wanted & ~direct)
    while len(at):  # successors down to the next directly sorted one
        at = at[~needed[at + 1]] + 1
        needed[at] = True
        at = at[~direct[at]]
    words = np.ndarray((len(data) - 7,), ">u8", data.tobytes(), 0, (1,))
    order = np.flatnonzero(needed & direct)
    tied, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for offset in range(0, LENGTH, 8):
        key = words[order[tied] + offset].astype(np.uint64)
        by = np.lexsort((key, group)) if offset else np.argsort(key, kind="stable")
        order[tied], key, group = order[tied][by], key[by], group[by]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])[:len(key)]
        single = new & np.append(new[1:], True)[:len(new)]
        group = np.cumsum(new)[~single]
        tied = tied[~single]
        if not len(tied):
            break
    starts = np.searchsorted(data[order], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        # suffixes that fall to a smaller byte come before those that do not
        bucket = np.concatenate([*induced[byte], order[starts[byte]:starts[byte + 1]]]).astype(np.int64)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & ~direct[before]]
        first = data[before]
        by = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[by])) + 1
        for part in np.split(before[by], cuts) if len(by) else []:
            induced[data[part[0]]].append(part)
    out = np.concatenate(out)
    return out[wanted[out]]


def equal_neighbours(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each suffix but the first has a common prefix of ``LENGTH`` bytes or more with the one before it."""
    words = np.ndarray((len(data) - 7,), ">u8", data.tobytes(), 0, (1,))
    common = np.ones(max(0, len(order) - 1), bool)
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        word = words[order + offset]
        common &= word[1:] == word[:-1]
    return common


def repeated_strings(pieces: list[bytes], counts: np.ndarray, rank: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """For each piece, which of its first strings also start earlier: in a lower rank, or in the same at a lower start."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.frombuffer(b"".join(pieces) + bytes(LENGTH + 8), np.uint8)
    base = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = base[piece] + inside
    wanted = np.zeros(len(data), bool)
    wanted[place] = True
    order = suffix_array(data, wanted)
    group = np.cumsum(np.concatenate([[False], ~equal_neighbours(data, order)]))[:len(order)]
    row = np.searchsorted(place, order)
    by = np.lexsort((start[piece[row]] + inside[row], rank[piece[row]], group))
    row, group = row[by], group[by]
    head = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:len(group)])
    first = row[np.repeat(head, np.diff(np.append(head, len(group))))]
    later = (rank[piece[row]] != rank[piece[first]]) | (start[piece[row]] + inside[row] != start[piece[first]] + inside[first])
    repeated = np.zeros(len(piece), bool)
    repeated[row[later]] = True
    return np.split(repeated, np.cumsum(counts)[:-1])


def united(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching [start, end) spans as one."""
    by = np.argsort(starts, kind="stable")
    starts, reach = starts[by], np.maximum.accumulate(ends[by]) if len(by) else ends
    new = np.concatenate([[True], starts[1:] > reach[:-1]])[:len(starts)]
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)] if len(by) else ends


def _groups(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[pa.Table]:
    """Tables of whole shards (column 0, in order), of ``least_rows`` rows or more but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= least_rows:
            table = pa.Table.from_batches(held)
            shard = table.column(0).to_numpy()
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _first_rows(keys: list[np.ndarray]) -> np.ndarray:
    """Where rows differ from the row before in any of the sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


STRETCH = "shard long, content long, doc long, text_hash long, start long, strings long"
SPAN = "doc long, text_hash long, start long, stop long, shard long"
PIECE = "shard long, doc long, text_hash long, start long, stop long, data binary"


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts.  Of equal ones in a batch only the earliest goes on; the others are repeated for certain
    and are passed on as spans (no content), dealt out by their text."""
    for batch in batches:
        doc, text_hash = (batch.column(i).to_numpy() for i in (0, 1))
        found = [stretches(x.as_py()) for x in batch.column(2)]
        shard, content, start, count = (np.concatenate([f[i] for f in found]) for i in range(4))
        row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        by = np.lexsort((start, text_hash[row], doc[row], content, shard))
        shard, content, start, count, row = (x[by] for x in (shard, content, start, count, row))
        head = np.flatnonzero(_first_rows([shard, content]))
        first = np.repeat(head, np.diff(np.append(head, len(row))))
        later = (doc[row] != doc[row[first]]) | (text_hash[row] != text_hash[row[first]]) | (start != start[first])
        keep = np.zeros(len(row), bool)
        keep[head] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep]) for x in (shard.view(np.int64), content.view(np.int64), doc[row], text_hash[row], start, count)],
            names=["shard", "content", "doc", "text_hash", "start", "strings"])
        spans = [(r, *united(start[i], start[i] + count[i] + LENGTH - 1)) for r, i in _by_row(row, later)]
        sizes = [len(s) for _, s, _ in spans]
        owner = np.repeat(np.array([r for r, _, _ in spans], np.int64), sizes)
        begin, end = (np.concatenate([np.empty(0, np.int64), *[s[i] for s in spans]]) for i in (1, 2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(text_hash[owner]), pa.nulls(len(owner), pa.int64()), pa.array(doc[owner]), pa.array(text_hash[owner]),
             pa.array(begin), pa.array(end - begin - LENGTH + 1)], names=["shard", "content", "doc", "text_hash", "start", "strings"])


def _by_row(row: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The chosen places of each row number."""
    at = np.flatnonzero(chosen)
    at = at[np.argsort(row[at], kind="stable")]
    cuts = np.flatnonzero(np.diff(row[at])) + 1
    return ((int(row[p[0]]), p) for p in np.split(at, cuts) if len(p))


def _settle_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of stretches whose equal stands earlier; the earliest of each goes on with its shard if others differ from it."""
    for table in _groups(batches, 100_000):
        ready = table.column(1).is_null().to_numpy()
        shard, content, doc, text_hash, start, count = (table.column(i).fill_null(0).to_numpy() for i in range(6))
        by = np.lexsort((start, text_hash, doc, content, ready, shard))
        shard, content, doc, text_hash, start, count, ready = (x[by] for x in (shard, content, doc, text_hash, start, count, ready))
        head = np.flatnonzero(_first_rows([shard, ready, content]))
        first = np.repeat(head, np.diff(np.append(head, len(shard))))
        later = (doc != doc[first]) | (text_hash != text_hash[first]) | (start != start[first])
        alone = _first_rows([shard[head], ready[head]])
        alone &= np.append(alone[1:], True)[:len(alone)]
        asked = np.zeros(len(shard), bool)
        asked[head[~alone]] = True
        asked &= ~ready
        out = asked | later | ready
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[out]), pa.array(text_hash[out]), pa.array(start[out]), pa.array((start + count + LENGTH - 1)[out]),
             pa.array(shard[out], mask=~asked[out])], names=["doc", "text_hash", "start", "stop", "shard"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are asked for; spans that are settled are united and go on without bytes."""
    for batch in batches:
        rows = []
        for doc, text_hash, text, spans in zip(*(batch.column(i) for i in range(4))):
            doc, text_hash, text = doc.as_py(), text_hash.as_py(), text.as_py()
            start, stop, shard = (spans.values.field(i) for i in range(3))
            settled = shard.is_null().to_numpy(zero_copy_only=False)
            start, stop = start.to_numpy(), stop.to_numpy()
            rows += [(text_hash, doc, text_hash, a, b, None)
                     for a, b in zip(*(x.tolist() for x in united(start[settled], stop[settled])))]
            rows += [(s, doc, text_hash, a, b, text[a:b]) for s, a, b in zip(
                shard.drop_null().to_pylist(), start[~settled].tolist(), stop[~settled].tolist())]
        columns = list(zip(*rows)) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                                         names=["shard", "doc", "text_hash", "start", "stop", "data"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that a suffix array of the shards' bytes finds earlier as well."""
    for table in _groups(batches, PART_BYTES // LENGTH):
        _, doc, text_hash, start, stop = (table.column(i).to_numpy() for i in range(5))
        bare = table.column(5).is_null().to_numpy()
        out = [(doc[bare], text_hash[bare], start[bare], stop[bare])]
        if not bare.all():
            doc, text_hash, start, stop = (x[~bare] for x in (doc, text_hash, start, stop))
            by = np.lexsort((text_hash, doc))
            rank = np.empty(len(by), np.int64)
            rank[by] = np.cumsum(_first_rows([doc[by], text_hash[by]]))
            found = repeated_strings(table.column(5).drop_null().to_pylist(), stop - start - LENGTH + 1, rank, start)
            for i, repeated in enumerate(found):
                at = np.flatnonzero(repeated)
                if len(at):
                    a, b = united(start[i] + at, start[i] + at + LENGTH)
                    out.append((np.full(len(a), doc[i]), np.full(len(a), text_hash[i]), a, b))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([o[i] for o in out])) for i in range(4)],
                                         names=["doc", "text_hash", "start", "stop"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte out that lies in a string of ``LENGTH`` bytes which also starts earlier in the corpus.

    Earlier means in a document with a smaller (integer) id, or further up in the same one; strings are judged on
    the input.  Returns one row per input row: the id, ``n_bytes``, ``removed`` (maximal
    [start, stop) byte spans), ``n_removed`` and ``kept`` (the remaining bytes, which may
    split a character).  A null text is empty and a null id the smallest; of rows that share an id the
    smaller text hash comes first, and equal rows are one document.
    """
    # both joins below read these same columns, so Spark shuffles the texts once and reuses them
    texts = with_text_hash(docs, text_col).select(
        F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_SMALLEST)).alias("doc"), "text_hash",
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("data"))
    keys = ["doc", "text_hash"]

    def by_document(spans: DataFrame, *names: str) -> DataFrame:
        return spans.groupBy(*keys).agg(F.collect_set(F.struct(*names)).alias("spans")).hint("shuffle_hash")

    found = texts.select("doc", "text_hash", "data").mapInArrow(_find_stretches, STRETCH)
    settled = found.repartition("shard").sortWithinPartitions("shard").mapInArrow(_settle_equal, SPAN)
    asked = by_document(settled, "start", "stop", "shard")
    pieces = texts.join(asked, keys).select("doc", "text_hash", "data", "spans").mapInArrow(_fetch, PIECE)
    spans = pieces.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _compare, "doc long, text_hash long, start long, stop long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, place = text.as_py(), 0
                starts, stops = (x.tolist() for x in united(*(spans.values.field(i).to_numpy() for i in (0, 1)))
                                 ) if spans.is_valid else ([], [])
                left = []
                for a, b in zip(starts, stops):
                    left.append(text[place:a])
                    place = b
                removed.append(list(map(list, zip(starts, stops))))
                kept.append(b"".join([*left, text[place:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in batch.column(1).to_pylist()], pa.int64()),
                 pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                names=["doc", "n_bytes", "removed", "kept"])

    out = texts.join(by_document(spans, "start", "stop"), keys, "left").select("doc", "data", "spans").mapInArrow(
        cut, "doc long, n_bytes long, removed array<array<long>>, kept binary")
    id_ = F.nullif("doc", F.lit(_SMALLEST)).cast(docs.schema[id_col].dataType).alias(id_col)
    return out.select(id_, "n_bytes", "removed", "kept", (F.col("n_bytes") - F.length("kept")).alias("n_removed"))
