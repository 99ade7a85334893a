"""Removal of long strings that an earlier document already has.

Every string of `LENGTH` bytes that also starts in a document with a smaller id is removed.
Equal strings are found by sorting suffixes in buckets:

1.  Of the short strings inside each `LENGTH`-byte string, the one with the smallest
    fingerprint leads it.  Equal strings have the same leader, and neighbours mostly share
    theirs, so one leader stands for a stretch of text.  Leaders that only one document
    has are dropped: nothing in their stretch repeats.
2.  The other stretches are dealt to buckets by ranges of their leader's text, between
    splitters taken from a sample.  A block of documents sends each distinct stretch once,
    with the smallest doc_id that has it, however many documents do.
3.  A bucket sorts all suffixes of its stretches by their first `LENGTH` bytes, eight at a
    time, and compares neighbours.  Equal strings never lie on two sides of a splitter.
4.  Each block is told which strings of its stretches an earlier document has.  For later
    documents with the same stretch, that is all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.llm.blocks import count_blocks, cut, in_blocks, ordered, packed, unpacked
from screenlab.llm.words import RollingHash, mix

#: Bytes of a string that counts as repeated, and of the short strings that can lead it.
LENGTH, LEADER = 50, 20
#: Bytes of text whose fingerprints are computed together.
_RUN = 1 << 19
#: One in so many documents, and one in so many of their leaders, is a sample for the splitters.
SAMPLED = 64, 97

MESSAGE = "block int, part int, keys binary, many binary"
ANSWER = "block int, part int, keys binary"
STRETCHES = "block int, part int, docs binary, sizes binary, data binary"
EARLIER = "block int, stretches binary, starts binary, stops binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The texts in runs of about `_RUN` bytes: number of the text, offset in it, and the bytes.

    A longer text is cut into several pieces, of which each string lies in exactly one.
    """
    held, size = [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for at in range(0, len(data) - LENGTH + 1, _RUN):
            held.append((i, at, data[at : at + _RUN + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= _RUN:
                yield _columns(held)
                held, size = [], 0
    if held:
        yield _columns(held)


def _columns(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    return np.array([x[0] for x in held]), np.array([x[1] for x in held]), [x[2] for x in held]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over each run of `width` values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


class Stretches:
    """The stretches of strings with one leader in a run of pieces that lie end to end.

    `leaders` has the leader's fingerprint, `piece`, `starts` and `counts` the piece, the first
    string's position in the buffer and the number of strings.
    """

    def __init__(self, run: list[bytes]):
        self.buffer = np.frombuffer(b"".join(run), dtype=np.uint8)
        stops = np.cumsum([len(data) for data in run])
        self.hash = RollingHash(self.buffer)
        at = np.arange(len(self.buffer) - LEADER + 1)
        self.short = self.hash.of(at, at + LEADER)
        leaders = _smallest(self.short, LENGTH - LEADER + 1)
        valid = np.ones(len(leaders), dtype=bool)
        for stop in stops[:-1]:
            valid[stop - LENGTH + 1 : stop] = False
        first = valid.copy()
        first[1:] &= (leaders[1:] != leaders[:-1]) | ~valid[:-1]
        self.starts = np.flatnonzero(first)
        self.counts = np.add.reduceat(valid, self.starts, dtype=np.int64)
        # The smallest of many fingerprints is small: mixed again, they spread evenly.
        self.leaders = mix(leaders[self.starts])
        self.piece = np.searchsorted(stops, self.starts, side="right")
        self.begins = np.concatenate([[0], stops[:-1]])

    def keep(self, kept: np.ndarray) -> None:
        self.leaders, self.piece, self.starts, self.counts = (x[kept] for x in (self.leaders, self.piece, self.starts, self.counts))

    def leading_text(self) -> np.ndarray:
        """The text of each leader."""
        at = self.starts + self.short[self.starts[:, None] + np.arange(LENGTH - LEADER + 1)].argmin(axis=1)
        return np.ascontiguousarray(self.buffer[at[:, None] + np.arange(LEADER)]).view(f"S{LEADER}")[:, 0]

    def fingerprints(self) -> np.ndarray:
        """Of the whole text of each stretch."""
        return self.hash.of(self.starts, self.starts + self.counts + LENGTH - 1)


def _messages(block: int, bounds: np.ndarray, columns: dict[str, pa.Array]) -> pa.Table:
    """One row for each part that has something between its bounds."""
    full = np.flatnonzero(np.diff(bounds))
    table = pa.table({"block": pa.array(np.full(len(bounds) - 1, block, np.int32)), "part": pa.array(np.arange(len(bounds) - 1, dtype=np.int32))} | columns)
    return table.take(pa.array(full))


def _ask(parts: int):
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """A block's distinct leaders, and whether several of its documents have them."""
        ids, texts = ordered(table)
        keys, docs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for text, _, run in _pieces(texts):
            found = Stretches(run)
            keys.append(found.leaders)
            docs.append(ids[text[found.piece]])
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        order = np.argsort(keys, kind="stable")  # documents stay in order within a key
        keys, docs = keys[order], docs[order]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        last = np.append(begin[1:], len(keys))[: len(begin)] - 1
        bounds = cut(keys[begin], parts)
        return _messages(key[0].as_py(), bounds, {"keys": packed(keys[begin], bounds), "many": packed((docs[begin] != docs[last]).astype(np.uint8), bounds)})

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Of each block's leaders, those that more than one document of the corpus has."""
    asked = unpacked(table.column("keys"), np.uint64)
    keys, many = np.concatenate(asked), np.concatenate(unpacked(table.column("many"), np.uint8))
    every, seen = np.unique(keys, return_counts=True)
    shared = np.union1d(every[seen > 1], keys[many > 0])
    told = [x[np.isin(x, shared, assume_unique=True)].tobytes() for x in asked]
    return pa.table([table.column("block"), table.column("part"), pa.array(told, pa.binary())], names=["block", "part", "keys"])


def _splitters(texts: DataFrame, parts: int) -> np.ndarray:
    """Texts between which leaders are dealt to the parts, from a sample that grows with them."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, run in _pieces(batch.column("text").to_pylist()):
                found = Stretches(run)
                found.keep(found.leaders % np.uint64(SAMPLED[1]) == 0)
                yield pa.record_batch([pa.array(found.leading_text().tolist(), pa.binary())], names=["leader"])

    some = texts.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(SAMPLED[0])) == 0)
    leaders = np.sort(np.array([r[0] for r in some.select("text").mapInArrow(sample, "leader binary").collect()], dtype=f"S{LEADER}"))
    return np.unique(leaders[np.arange(1, parts) * len(leaders) // parts]) if len(leaders) else leaders


def _take(buffer: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes [start, start + size) of a buffer, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return buffer[np.arange(sizes.sum()) + np.repeat(shift, sizes)]


def _send(splitters: np.ndarray):
    def send(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """The distinct stretches of a block whose leader is shared, each with its first document."""
        ids, texts = ordered(left)
        shared = np.sort(np.concatenate([np.empty(0, np.uint64), *unpacked(right.column("keys"), np.uint64)]))
        parts, docs, sizes, data, known = [], [], [], [], np.empty(0, np.uint64)
        for text, _, run in _pieces(texts):
            found = Stretches(run)
            at = np.minimum(np.searchsorted(shared, found.leaders), max(len(shared) - 1, 0))
            found.keep(shared[at] == found.leaders if len(shared) else np.zeros(len(at), bool))
            names, first = np.unique(found.fingerprints(), return_index=True)
            new = ~np.isin(names, known, assume_unique=True)
            known = np.concatenate([known, names[new]])
            found.keep(first[new])
            parts.append(np.searchsorted(splitters, found.leading_text(), side="right"))
            docs.append(ids[text[found.piece]])
            sizes.append(found.counts + LENGTH - 1)
            data.append(_take(found.buffer, found.starts, sizes[-1]))
        none = np.empty(0, np.int64)
        parts, docs, sizes = (np.concatenate([none, *x]) for x in (parts, docs, sizes))
        data = np.concatenate([np.empty(0, np.uint8), *data])
        order = np.argsort(parts, kind="stable")
        data, sizes = _take(data, (np.cumsum(sizes) - sizes)[order], sizes[order]), sizes[order]
        bounds = np.searchsorted(parts[order], np.arange(len(splitters) + 2))
        edges = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        squeezed = [pa.compress(data[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(edges, edges[1:])]
        columns = {"docs": packed(docs[order], bounds), "sizes": packed(sizes.astype(np.int32), bounds), "data": pa.array(squeezed, pa.binary())}
        return _messages(key[0].as_py(), bounds, columns)

    return send


def sorted_strings(buffer: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions `at` in the order of the `LENGTH` bytes that start there, and which of them begin a new string.

    A multikey quicksort whose letters are eight bytes: positions are split by one letter, and
    only those that still agree with others, and differ in the next letter, are sorted on.
    """
    letters = np.ndarray(max(len(buffer) - 7, 0), ">u8", np.ascontiguousarray(buffer), strides=(1,))
    first = letters[at].astype(np.uint64)
    order = np.argsort(first)
    first, at = first[order], at[order]
    new = np.append(True, first[1:] != first[:-1])[: len(at)]
    for offset in [*range(8, LENGTH - 8, 8), LENGTH - 8]:
        tied = ~new
        tied[:-1] |= ~new[1:]
        tied = np.flatnonzero(tied)  # whole groups of positions that agree so far
        if not len(tied):
            break
        letter, group = letters[at[tied] + offset].astype(np.uint64), np.cumsum(new[tied])
        differs = (letter[1:] != letter[:-1]) & (group[1:] == group[:-1])
        open_groups = np.zeros(group[-1] + 1, bool)
        open_groups[group[1:][differs]] = True
        some = np.flatnonzero(open_groups[group])
        if len(some):
            turn = some[np.lexsort((letter[some], group[some]))]
            at[tied[some]], letter[some] = at[tied[turn]], letter[turn]
            new[tied[1:]] |= (letter[1:] != letter[:-1]) & (group[1:] == group[:-1])
    return at, new


def _compare(table: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes and tell each block which strings of its stretches an earlier document has."""
    docs, sizes = (unpacked(table.column(c), t) for c, t in (("docs", np.int64), ("sizes", np.int32)))
    data = [pa.decompress(x, int(n.sum(dtype=np.int64)), "zstd") for x, n in zip(table.column("data").to_pylist(), sizes)]
    buffer = np.frombuffer(b"".join(data), np.uint8)
    block = np.repeat(table.column("block").to_numpy(), [len(x) for x in docs])
    docs, sizes = np.concatenate(docs), np.concatenate(sizes).astype(np.int64)
    begins, counts = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    at = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    at, new = sorted_strings(buffer, at)
    groups = np.flatnonzero(new)
    which = np.searchsorted(begins, at, side="right") - 1
    owners = docs[which]
    earliest = np.minimum.reduceat(owners, groups)
    earlier = np.zeros(len(buffer) + 1, dtype=bool)
    earlier[at[owners > np.repeat(earliest, np.diff(np.append(groups, len(at))))]] = True
    # Strings that follow each other cover one span; the last bytes of a stretch start none.
    change = np.flatnonzero(earlier[1:] != earlier[:-1]) + 1
    change = np.concatenate([[0], change]) if earlier[0] else change
    first, last = change[::2], change[1::2]
    here = np.searchsorted(begins, first, side="right") - 1
    keys = _keys_of(buffer, begins, sizes, np.unique(here), here)
    order = np.argsort(block[here], kind="stable")
    told, bounds = np.unique(block[here][order], return_index=True)
    bounds = np.append(bounds, len(order))
    spans = [x.astype(np.int32)[order] for x in (first - begins[here], last - begins[here] + LENGTH - 1)]
    return pa.table([pa.array(told.astype(np.int32)), packed(keys[order], bounds), *(packed(x, bounds) for x in spans)], names=["block", "stretches", "starts", "stops"])


def _keys_of(buffer: np.ndarray, begins: np.ndarray, sizes: np.ndarray, wanted: np.ndarray, here: np.ndarray) -> np.ndarray:
    """Fingerprints of the stretches `here`, all of which are `wanted`, computed a run at a time."""
    keys, a = np.empty(len(wanted), np.uint64), 0
    while a < len(wanted):
        start = begins[wanted[a]]
        b = max(a + 1, int(np.searchsorted(begins[wanted], start + _RUN)))
        some = wanted[a:b]
        hashes = RollingHash(buffer[start : begins[some[-1]] + sizes[some[-1]]])
        keys[a:b] = hashes.of(begins[some] - start, begins[some] - start + sizes[some])
        a = b
    return keys[np.searchsorted(wanted, here)]


def _remove(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """Each document's bytes outside the strings that an earlier one has."""
    ids, texts = ordered(left)
    told = np.concatenate([np.empty(0, np.uint64), *unpacked(right.column("stretches"), np.uint64)])
    starts, stops = (np.concatenate([np.empty(0, np.int32), *unpacked(right.column(c), np.int32)]) for c in ("starts", "stops"))
    order = np.argsort(told, kind="stable")
    told, starts, stops = told[order], starts[order], stops[order]
    known, owner = np.empty(0, np.uint64), np.empty(0, np.int64)
    gone: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for text, offset, run in _pieces(texts):
        found = Stretches(run)
        keys, docs = found.fingerprints(), ids[text[found.piece]]
        names, first = np.unique(keys, return_index=True)
        place = np.minimum(np.searchsorted(known, names), max(len(known) - 1, 0))
        seen = known[place] == names if len(known) else np.zeros(len(names), bool)
        owners = docs[first]
        owners[seen] = owner[place[seen]]
        # Documents come in order: later ones lose all of a stretch that an earlier one of the block has.
        whole = np.flatnonzero(owners[np.searchsorted(names, keys)] < docs)
        known, owner = np.concatenate([known, names[~seen]]), np.concatenate([owner, owners[~seen]])
        order = np.argsort(known)
        known, owner = known[order], owner[order]
        a, b = np.searchsorted(told, keys), np.searchsorted(told, keys, side="right")
        part = np.repeat(np.arange(len(keys)), b - a)
        span = np.arange(len(part)) + np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a)
        stretch = np.concatenate([whole, part])
        shift = found.starts[stretch] - found.begins[found.piece[stretch]] + offset[found.piece[stretch]]
        from_, to = np.concatenate([np.zeros(len(whole), np.int64), starts[span]]) + shift, np.concatenate([found.counts[whole] + LENGTH - 1, stops[span]]) + shift
        row = text[found.piece[stretch]]
        order = np.argsort(row, kind="stable")
        rows, bounds = np.unique(row[order], return_index=True)
        for i, x in zip(rows.tolist(), np.split(order, bounds[1:])):
            gone.setdefault(i, []).append((from_[x], to[x]))
    out = []
    for i, (doc, text) in enumerate(zip(ids.tolist(), texts)):
        data = np.frombuffer((text or "").encode(), np.uint8)
        if i not in gone:
            out.append((doc, len(data), 0, 0, data.tobytes()))
            continue
        change = np.zeros(len(data) + 1, np.int32)
        for begin, end in gone[i]:
            np.add.at(change, begin, 1)
            np.add.at(change, end, -1)
        here = np.cumsum(change[:-1], dtype=np.int32) > 0
        n_spans = int(here[0]) + int((here[1:] & ~here[:-1]).sum())
        out.append((doc, len(data), int(here.sum()), n_spans, data[~here].tobytes()))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return pa.table([pa.array([r[k] for r in out], pa.binary() if k == 4 else pa.int64()) for k in range(5)], names=names)


def remove_repeated(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and the bytes kept.

    A null text counts as empty.  Strings never cross documents, and they are judged on
    the input, not on what other removals leave.  Kept bytes can begin or end inside a
    character.  Rows with the same doc_id count as one document with several texts,
    which do not remove from each other; rows without a doc_id
    are left out.
    """
    blocks = count_blocks(docs, text)
    parts = 2 * blocks
    texts = in_blocks(docs, blocks, text)
    asked = texts.groupBy("block").applyInArrow(_ask(parts), MESSAGE)
    shared = asked.groupBy("part").applyInArrow(_answer, ANSWER)
    stretches = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send(_splitters(in_blocks(docs, 1, text), parts)), STRETCHES)
    earlier = stretches.groupBy("part").applyInArrow(_compare, EARLIER)
    return texts.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(_remove, RESULT)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document what was removed, and the digest of what stays."""
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
