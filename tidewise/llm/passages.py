"""Removal of passages that an earlier document already holds, by suffix sorting.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Sorting every suffix of a large corpus would move each
byte dozens of times, so suffixes are sorted only where a repeat is possible:

1. Every window of ``length`` bytes is keyed by the smallest hash of the
   ``ANCHOR`` byte strings inside it.  Equal windows have equal keys.  Keys found in
   one document only are dropped; they are compared as packed arrays, one per task and
   bucket, and each task sends a key once, however many of its documents hold it.
2. The windows under the remaining keys go, as short segments, to the bucket of
   their key.  There their suffixes are sorted deep-shallow: multikey quicksort on the
   first ``SHALLOW`` bytes, then blind tries for groups that are still tied.  Runs of
   equal suffixes show the first document that holds each window.
3. The spans found are cut out of their documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.textbytes import mix, prefix_hash, span_hash, window_runs

ANCHOR = 24
# Windows that share a key by chance are only compared in vain, so keys are as short as a few billion distinct ones allow.
KEY_BITS = 40
SHALLOW = 16
KEY_BUCKET = 24 << 20
SORT_BUCKET = 6 << 20
SEND_BYTES = 8 << 20
LOAD_BYTES = 1 << 20


def _starts_of_groups(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in columns that are sorted together."""
    n = len(sorted_columns[0])
    change = np.zeros(n, bool)
    change[:1] = True
    for column in sorted_columns:
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


# --- deep-shallow sorting -------------------------------------------------------------------


def multikey_quicksort(words: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``words`` (unsigned integers, first column first), and group numbers of equal rows.

    ``blocks`` has the first row of each block of rows that is sorted on its own.  Three-way
    partitioning around a pivot, as in multikey quicksort; all open groups are partitioned in the
    same pass, so that a pass is a few array operations.
    """
    n, depth = words.shape
    order = np.arange(n)
    length = np.diff(np.r_[blocks, n])
    start = np.repeat(blocks, length)
    column = np.zeros(n, np.int64)
    active = np.flatnonzero(np.repeat(length > 1, length))
    while len(active):
        rows = order[active]
        value = words[rows, column[active]]
        head = start[active]
        first = np.flatnonzero(np.r_[True, head[1:] != head[:-1]])
        size = np.diff(np.r_[first, len(active)])
        pivot = np.repeat(value[first + size // 2], size)
        side = (value > pivot).astype(np.int8) - (value < pivot) + 1
        below, equal = (np.repeat(np.add.reduceat((side == k).astype(np.int64), first), size) for k in (0, 1))
        rank = np.empty(len(active), np.int64)
        for k, base in ((0, 0), (1, below), (2, below + equal)):
            seen = np.cumsum(side == k)
            before = np.repeat(np.r_[0, seen[first[1:] - 1]], size)
            rank = np.where(side == k, head + base + seen - before - 1, rank)
        order[rank] = rows
        deeper = column[active] + (side == 1)
        column[rank] = deeper
        start[rank] = head + np.where(side == 0, 0, np.where(side == 1, below, below + equal))
        width = np.where(side == 0, below, np.where(side == 1, equal, np.repeat(size, size) - below - equal))
        active = np.sort(rank[(width > 1) & (deeper < depth)])
    return order, start


class BlindTrie:
    """Groups equal strings and keeps distinct ones in order, comparing few characters.

    Inner nodes hold only the position at which their strings first differ and one branch per
    character there.  A search follows the branches blindly to some leaf; a single comparison
    with that leaf then gives the true common prefix, and thus where the new string belongs.
    """

    def __init__(self):
        self.root = None

    def insert(self, text: bytes, row: int) -> None:
        if self.root is None:
            self.root = (text, [row])
            return
        node = self.root
        while isinstance(node, list):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(row)
            return
        common = next(k for k, (a, b) in enumerate(zip(node[0], text)) if a != b)
        other, parent, node = node[0][common], None, self.root
        while isinstance(node, list) and node[0] < common:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == common:
            node[1][text[common]] = (text, [row])
            return
        split = [common, {other: node, text[common]: (text, [row])}]
        if parent is None:
            self.root = split
        else:
            parent[1][text[parent[0]]] = split

    def groups(self) -> list[list[int]]:
        found, stack = [], [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack.extend(node[1][c] for c in sorted(node[1], reverse=True))
            else:
                found.append(node[1])
        return found


def equal_suffixes(text: np.ndarray, starts: np.ndarray, length: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order, within each block, of the ``length``-byte strings at ``starts``, and a number per run of equal ones."""
    shallow = min(SHALLOW, length) // 8
    words = np.zeros((len(starts), shallow), np.uint64)
    for k in range(shallow):
        for byte in range(8):
            words[:, k] = (words[:, k] << np.uint64(8)) | text[starts + 8 * k + byte]
    order, group = multikey_quicksort(words, blocks)
    # Copies of one string stand for each other: a trie gets one of each.
    deep = span_hash(prefix_hash(text), starts + 8 * shallow, starts + length)[order]
    by = np.lexsort((deep, group))
    order, deep = order[by], deep[by]
    copies = _starts_of_groups(group, deep)
    tied = _starts_of_groups(group[copies])
    many = np.diff(np.r_[tied, len(copies)])
    size = np.diff(np.r_[copies, len(order)])
    rank, raw = np.arange(len(copies)), text.tobytes()
    for a, n in zip(tied[many > 1].tolist(), many[many > 1].tolist()):
        trie = BlindTrie()
        for k, at in enumerate(starts[order[copies[a:a + n]]].tolist(), a):
            trie.insert(raw[at + 8 * shallow:at + length], k)
        rank[a:a + n] = [k for rows in trie.groups() for k in rows[:1]]
    size, first = size[rank], copies[rank]
    begin = np.cumsum(size) - size
    return order[np.arange(len(order)) + np.repeat(first - begin, size)], np.repeat(begin, size)


# --- windows and their keys -----------------------------------------------------------------


def _window_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """(first start, number of starts, text index, key) of neighbouring windows with the same key."""
    anchor = min(ANCHOR, length)
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - anchor + 1)
    low = span_hash(prefix_hash(data), at, at + anchor)
    width, reach = length - anchor + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:n], low[width - reach:width - reach + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[text + 1]
    change = np.r_[True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(change & inside)
    ends = np.flatnonzero(inside & np.r_[change[1:] | ~inside[1:], True]) + 1
    return first, ends - first, text[first], mix(low[first]) >> np.uint64(64 - KEY_BITS)


# --- packed exchange ------------------------------------------------------------------------
#
# Keys and segments are far smaller than a row of their own would be.  A task therefore packs
# what it sends to one bucket into a single row of byte strings: ``who`` lists the texts (id and
# version), and the other columns have one entry per item.

_PACKED = "bucket long, sent boolean, who binary, row binary, key binary, place binary, n binary, body binary"


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many spans, one after the other; the index, 8 bytes for each of them, is made for one load at a time."""
    before = np.cumsum(sizes) - sizes
    gathered = np.empty(sizes.sum(), data.dtype)
    for part in np.split(np.arange(len(sizes)), _starts_of_groups(before // LOAD_BYTES)[1:]) if len(sizes) else ():
        a, b = before[part[0]], before[part[-1]] + sizes[part[-1]]
        gathered[a:b] = data[np.arange(a, b) + np.repeat(starts[part] - before[part], sizes[part])]
    return gathered


def _squeeze(values: np.ndarray | None) -> bytes:
    return b"" if values is None else zlib.compress(np.ascontiguousarray(values), 1)


def _restore(packed: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed) if packed else b"", dtype)


def _rising(values: np.ndarray) -> bytes:
    """Sorted keys as the steps between them; the leading bytes, mostly 0, stand together."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return _squeeze(steps.view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8].T)


def _from_rising(packed: bytes) -> np.ndarray:
    planes = _restore(packed, np.uint8).reshape(KEY_BITS // 8, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :KEY_BITS // 8] = planes.T
    return np.cumsum(steps.view(np.uint64)[:, 0], dtype=np.uint64)


def _pack(buckets: int, sent: bool, ids, versions, row, key, place=None, n=None, data=None, starts=None, sizes=None):
    """Record batches with one packed row per bucket; ``row`` points into ids and versions, and ``key`` is sorted.

    What is still to be compared is ``sent`` to the bucket of its key.  The rest is decided and goes by its text, so
    that a passage which very many texts hold does not fill one bucket.
    """
    if not len(row):
        return
    bucket = ((key if sent else _text_hash(ids, versions)[row]) % np.uint64(buckets)).astype(np.int64)
    by = np.argsort(bucket, kind="stable")
    rows = []
    for part in np.split(by, _starts_of_groups(bucket[by])[1:]):
        used, local = np.unique(row[part], return_inverse=True)
        rows.append({
            "bucket": int(bucket[part[0]]), "sent": sent,
            "who": _squeeze(np.stack([ids[used], versions[used]])), "row": _squeeze(local.astype(np.uint32)), "key": _rising(key[part] // np.uint64(buckets if sent else 1)),
            "place": _squeeze(None if place is None else place[part].astype(np.uint32)),
            "n": _squeeze(None if n is None else n[part].astype(np.uint32)),
            "body": _squeeze(None if data is None else _gather(data, starts[part], sizes[part]))})
    yield pa.RecordBatch.from_pylist(rows, pa.schema([
        ("bucket", pa.int64()), ("sent", pa.bool_()), *((c, pa.binary()) for c in ("who", "row", "key", "place", "n", "body"))]))


def _unpack(table: pa.Table, buckets: int) -> dict[str, np.ndarray]:
    """The items of all packed rows of one bucket."""
    columns = {k: [] for k in ("sent", "id", "version", "key", "place", "n", "body")}
    for packed in table.to_pylist():
        who = _restore(packed["who"], np.int64).reshape(2, -1)
        row = _restore(packed["row"], np.uint32)
        columns["sent"].append(np.full(len(row), packed["sent"]))
        columns["id"].append(who[0][row])
        columns["version"].append(who[1][row])
        key = _from_rising(packed["key"])
        columns["key"].append(key * np.uint64(buckets) + np.uint64(packed["bucket"]) if packed["sent"] else key)
        columns["place"].append(_restore(packed["place"], np.uint32).astype(np.int64))
        columns["n"].append(_restore(packed["n"], np.uint32).astype(np.int64))
        columns["body"].append(_restore(packed["body"], np.uint8))
    return {k: np.concatenate(columns.pop(k)) for k in tuple(columns)}


def _distinct_texts(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Whether a row is the first of its text (id and version) in the batch."""
    order = np.lexsort((versions, ids))
    fresh = np.zeros(len(ids), bool)
    fresh[order[_starts_of_groups(ids[order], versions[order])]] = True
    return fresh


def _text_hash(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.uint64) ^ mix(versions.astype(np.uint64)))


def _send_home(homes: int, ids: np.ndarray, versions: np.ndarray, items: np.ndarray) -> pa.Table:
    """Items of 8 bytes for their texts, packed into one row for each group of texts, not one for each text."""
    home = (_text_hash(ids, versions) % np.uint64(homes)).astype(np.int64)
    order = np.lexsort((versions, ids, home))
    home, ids, versions, items = home[order], ids[order], versions[order], items[order]
    rows = {"home": [], "who": [], "many": [], "items": []}
    for part in np.split(np.arange(len(home)), _starts_of_groups(home)[1:]) if len(home) else ():
        first = _starts_of_groups(ids[part], versions[part])
        rows["home"].append(int(home[part[0]]))
        rows["who"].append(_squeeze(np.stack([ids[part][first], versions[part][first]])))
        rows["many"].append(_squeeze(np.diff(np.r_[first, len(part)])))
        rows["items"].append(_squeeze(items[part]))
    return pa.table(rows, pa.schema([("home", pa.int64()), ("who", pa.binary()), ("many", pa.binary()), ("items", pa.binary())]))


def _at_home(table: pa.Table) -> pa.Table:
    """One row per text with all its items."""
    ids, versions, items = [], [], []
    for packed in table.to_pylist():
        who, many = _restore(packed["who"], np.int64).reshape(2, -1), _restore(packed["many"], np.int64)
        ids.append(np.repeat(who[0], many))
        versions.append(np.repeat(who[1], many))
        items.append(_restore(packed["items"], np.uint64))
    ids, versions, items = (np.concatenate(x) for x in (ids, versions, items))
    order = np.lexsort((versions, ids))
    first = _starts_of_groups(ids[order], versions[order])
    return pa.table({"id": pa.array(ids[order][first], pa.int64()), "version": pa.array(versions[order][first], pa.int64()),
                     "found": pa.array([x.tobytes() for x in np.split(items[order], first[1:])], pa.binary())})


_HOME = "home long, who binary, many binary, items binary"
_FOUND = "id long, version long, found binary"


def _compared(packed: DataFrame, compare, homes: int) -> DataFrame:
    """What ``compare`` finds in each bucket, one row per text."""
    return packed.groupBy("bucket").applyInArrow(lambda table: _send_home(homes, *compare(table)), _HOME).groupBy("home").applyInArrow(_at_home, _FOUND)


# --- the stages -----------------------------------------------------------------------------


def _loads(found):
    """Arrays of neighbouring runs joined until they stand for about ``SEND_BYTES`` of text, which bounds what a task holds."""
    load, size = [], 0
    for n, arrays in found:
        load.append(arrays)
        size += n
        if size >= SEND_BYTES:
            yield tuple(np.concatenate(x) for x in zip(*load))
            load, size = [], 0
    if load:
        yield tuple(np.concatenate(x) for x in zip(*load))


def _shared_keys(docs: DataFrame, length: int, buckets: int, homes: int) -> DataFrame:
    """Per text, the keys of its windows that another text holds too, be it of the same id.

    A key that several documents of one load hold is known to be shared; all these rows pass
    as they are, and only the first is compared with other loads.  Of a key that one document
    holds, each of its texts is compared.  A first row may meet nothing but another text of its own
    id, which then needs the key as well: the documents that the first row stands for have other ids.
    """

    def keys_of(batch):
        fresh = _distinct_texts(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        for at, data, offsets, _ in window_runs(batch.column(2), length):
            _, _, text, key = _window_runs(data, offsets, length)
            keep = fresh[at + text]
            yield len(data), (at + text[keep], key[keep])

    def pack(batches):
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, key in _loads(keys_of(batch)):
                order = np.lexsort((ids[row], key))
                row, key = row[order], key[order]
                first = _starts_of_groups(key)
                size = np.diff(np.r_[first, len(key)])
                several = ids[row[first]] != ids[row[first + size - 1]] if len(first) else np.zeros(0, bool)
                known = np.repeat(several, size)
                compared = _starts_of_groups(key, np.where(known, -1, row))
                yield from _pack(buckets, True, ids, versions, row[compared], key[compared])
                yield from _pack(buckets, False, ids, versions, row[known], key[known])

    def compare(table):
        x = _unpack(table, buckets)
        order = np.lexsort((x["version"], x["id"], x["key"]))
        key, ids, versions = x["key"][order], x["id"][order], x["version"][order]
        first = _starts_of_groups(key)
        size = np.diff(np.r_[first, len(key)])
        last = first + size - 1
        several = (ids[first] != ids[last]) | (versions[first] != versions[last])
        # Known keys came with their texts, apart from the others that hold them: they pass whatever is beside them.
        shared = order[np.repeat(several, size) | ~x["sent"][order]]
        return x["id"][shared], x["version"][shared], x["key"][shared]

    return _compared(docs.mapInArrow(pack, _PACKED), compare, homes)


def _repeats(candidates: DataFrame, length: int, buckets: int, homes: int) -> DataFrame:
    """Per text, (start, count) of windows that a document with a smaller id holds.

    ``candidates`` has id, version, text and the shared keys.
    """

    def segments_of(batch):
        fresh = _distinct_texts(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        for at, data, offsets, base in window_runs(batch.column(2), length):
            first, count, text, key = _window_runs(data, offsets, length)
            keys = [np.frombuffer(x, np.uint64) for x in batch.column(3).slice(at, len(offsets) - 1).to_pylist()]
            wanted = mix(np.concatenate(keys) ^ mix(np.repeat(np.arange(len(keys), dtype=np.uint64), [len(k) for k in keys])))
            keep = np.isin(mix(key ^ mix(text.astype(np.uint64))), wanted) & fresh[at + text]
            first, count, text, key = first[keep], count[keep], text[keep], key[keep]
            size = count + length - 1
            yield len(data), (at + text, key, first - offsets[text] + base, count, span_hash(prefix_hash(data), first, first + size), _gather(data, first, size))

    def pack(batches):
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            # Of equal segments in a load, the first with the smallest id stands for all.  Those of larger ids are
            # repeats.  Others of its own id share its fate: they follow it without a body, and with 0 windows.
            for row, key, place, count, same, body in _loads(segments_of(batch)):
                size = count + length - 1
                begin = np.cumsum(size) - size
                order = np.lexsort((ids[row], same, key))
                row, key, place, count, same, size, begin = (x[order] for x in (row, key, place, count, same, size, begin))
                lead = _starts_of_groups(key, same)
                later = ids[row] > np.repeat(ids[row[lead]], np.diff(np.r_[lead, len(key)]))
                sent, leads = ~later, np.zeros(len(key), bool)
                leads[lead] = True
                yield from _pack(buckets, True, ids, versions, row[sent], key[sent], place[sent], (count * leads)[sent], body, begin[sent], (size * leads)[sent])
                yield from _pack(buckets, False, ids, versions, row[later], key[later], place[later], count[later])

    def compare(table):
        x = _unpack(table, buckets)
        known, rows = np.flatnonzero(~x["sent"]), np.flatnonzero(x["sent"])
        leads = x["n"][rows] > 0
        lead = rows[leads]
        owner, offset, count = _earlier_windows(x["id"][lead], x["key"][lead], x["n"][lead], x["body"], length)
        # What is found in a segment holds for those that follow it, too.
        first, last = (np.searchsorted(owner, np.cumsum(leads) - 1, side) for side in ("left", "right"))
        many = last - first
        found = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        owner, offset, count = np.repeat(rows, many), offset[found], count[found]
        spans = np.stack([np.r_[x["place"][known], x["place"][owner] + offset], np.r_[x["n"][known], count]], axis=1)
        return (np.r_[x["id"][known], x["id"][owner]], np.r_[x["version"][known], x["version"][owner]],
                spans.astype(np.uint32).view(np.uint64).ravel())

    return _compared(candidates.mapInArrow(pack, _PACKED), compare, homes)


def _earlier_windows(ids, keys, count, body, length):
    """(segment, offset, count) of the windows whose string also starts in a segment of a smaller id, by segment.

    Segment k has the key keys[k] and starts count[k] windows; ``body`` holds all segments in turn.  Sorting takes
    a hundred times the memory of the bytes sorted, so keys are compared in loads of about ``LOAD_BYTES``.
    """
    if not len(ids):
        return (np.zeros(0, np.int64),) * 3
    size = count + length - 1
    begin = np.cumsum(size) - size
    order = np.argsort(keys, kind="stable")
    first = _starts_of_groups(keys[order])
    before = (np.cumsum(size[order]) - size[order])[first]
    found = []
    for part in np.split(order, first[_starts_of_groups(before // LOAD_BYTES)][1:]):
        segment, offset, many = _earlier_in_load(ids[part], keys[part], count[part], _gather(body, begin[part], size[part]), length)
        found.append((part[segment], offset, many))
    segment, offset, many = (np.concatenate(x) for x in zip(*found))
    by = np.argsort(segment, kind="stable")
    return segment[by], offset[by], many[by]


def _earlier_in_load(ids, keys, count, body, length):
    """The same for segments that are sorted together."""
    size = count + length - 1
    begin = np.cumsum(size) - size
    same = span_hash(prefix_hash(body), begin, begin + size)
    order = np.lexsort((ids, same, keys))
    first = _starts_of_groups(keys[order], same[order])
    lead = order[first]
    which = np.empty(len(ids), np.int64)
    which[order] = np.repeat(np.arange(len(lead)), np.diff(np.r_[first, len(order)]))
    base = np.cumsum(count[lead]) - count[lead]
    least = np.repeat(ids[lead], count[lead])
    # Where different segments share a key, one copy of each is sorted, by all windows that start in it.
    of_key = _starts_of_groups(keys[lead])
    mixed = np.repeat(np.diff(np.r_[of_key, len(lead)]) > 1, np.diff(np.r_[of_key, len(lead)]))
    sort = np.flatnonzero(np.repeat(mixed, count[lead]))
    starts = np.repeat(begin[lead] - base, count[lead])[sort] + sort
    if len(sort):
        order, group = equal_suffixes(body, starts, length, _starts_of_groups(np.repeat(keys[lead], count[lead])[sort]))
        first = _starts_of_groups(group)
        least[sort[order]] = np.repeat(np.minimum.reduceat(least[sort[order]], first), np.diff(np.r_[first, len(order)]))
    # Back to every segment, copies included.
    at = np.cumsum(count) - count
    segment = np.repeat(np.arange(len(ids)), count)
    earlier = np.flatnonzero(least[np.arange(len(segment)) + np.repeat(base[which] - at, count)] < ids[segment])
    gap = (np.diff(earlier) > 1) | (np.diff(segment[earlier]) > 0)
    first, last = earlier[np.r_[len(earlier) > 0, gap][:len(earlier)]], earlier[np.r_[gap, len(earlier) > 0][:len(earlier)]]
    return segment[first], first - at[segment[first]], last - first + 1


def _cut(batches, length: int):
    """Remove the found windows from every text; spans are maximal runs of removed bytes."""
    for batch in batches:
        column = batch.column("text").fill_null(b"")
        kept, removed, spans = [], [], []
        for text, found in zip(column.to_pylist(), batch.column("found").to_pylist()):
            if not found:
                kept.append(text)
                removed.append(0)
                spans.append([])
                continue
            starts, counts = np.frombuffer(found, np.uint32).astype(np.int64).reshape(-1, 2).T
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate((starts + counts + length - 1)[order])
            first = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
            cuts = list(zip(starts[first].tolist(), ends[np.r_[first[1:] - 1, len(ends) - 1]].tolist()))
            edges = [0, *(x for cut in cuts for x in cut), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(sum(b - a for a, b in cuts))
            spans.append([{"start": a, "end": b} for a, b in cuts])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in batch.schema.names if c not in ("text", "found")), pa.array(kept, pa.binary()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            [*(c for c in batch.schema.names if c not in ("text", "found")), "kept", "n_removed", "spans"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                             carry: tuple[str, ...] = ()) -> DataFrame:
    """``(<id_col>, row, kept, n_removed, spans)`` per row of ``docs``; ``row`` has the columns of ``carry``.

    ``kept`` is what remains of the UTF-8 bytes, and ``spans`` the removed byte ranges, in order.
    A null text is empty.  Repeated rows and rows that share
    an id never remove each other's bytes.  Rows with a null id stay whole and remove nothing.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("version"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       F.struct(F.lit(True).alias("present"), *carry).alias("row"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = docs.where(F.col("id").isNotNull())
    placed = known.repartition("id", "version")

    homes = 1 + total // KEY_BUCKET

    # Both readers of ``placed`` take all its columns, so that Spark shuffles the texts once for the two.
    candidates = placed.join(_shared_keys(known, length, 1 + total // KEY_BUCKET, homes), ["id", "version"]).select("id", "version", "text", "found", "row")
    spans = _repeats(candidates, length, 1 + total // SORT_BUCKET, homes)
    cut = placed.join(spans, ["id", "version"], "left").select("id", "version", "row", "text", "found")
    cut = cut.union(docs.where(F.col("id").isNull()).select("id", "version", "row", "text", F.lit(None).cast("binary")))
    schema = f"id long, version long, row {placed.schema['row'].dataType.simpleString()}, kept binary, n_removed long, spans array<struct<start: long, end: long>>"
    return cut.mapInArrow(lambda batches: _cut(batches, length), schema).drop("version").withColumnRenamed("id", id_col)
