"""Remove passages that an earlier document already holds, by merging sorted suffixes.

Every string of ``length`` bytes has an anchor: the position inside it whose
24-byte gram hashes lowest. Equal strings have equal anchors, so only the
suffixes at anchors need sorting, about one position in fourteen:

1. Sorted runs of anchor hashes are exchanged, to find the grams that occur in
   more than one document.
2. The texts around those anchors are sorted by the suffix that starts at the
   anchor. The runs are front-coded, exchanged, and merged by a loser tree that
   compares two suffixes only beyond the prefix they are known to share.
3. Suffixes that share their gram are now neighbours. Among them, the strings of
   ``length`` bytes are compared exactly.

Equal texts within a run are settled there and exchanged once, so passages with
very many copies do not pile up in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

LENGTH = 50
GRAM = 24
RUN_BYTES = 8 << 20
TASK_KEYS = 1_000_000
TASK_BYTES = 24 << 20
_CHUNK_BYTES = 256 << 10
_LAST = np.iinfo(np.int64).max  # stands for a null doc_id: such documents come last

_KEY_RUNS = "part int, settled boolean, first long, keys binary, docs binary"
_SUFFIX_RUNS = "part int, settled boolean, size int, data binary"
_SPAN_LISTS = "part int, spans binary"
_SPANS = "doc_id long, version long, spans binary"


def find_anchors(octets: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes in texts that stand end to end in ``octets``.

    Returns each anchor's position, the first and last start of the strings that
    it anchors, and the 48-bit hash of its gram.
    """
    none = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    if len(octets) < length:
        return none
    odd, mix = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
    grams = {1: (octets.astype(np.uint64) + np.uint64(1)) * odd}
    for n in (2, 4, 8, 16):
        half = grams[n // 2]
        both = half[:-(n // 2)] * mix + half[n // 2:]
        grams[n] = both ^ (both >> np.uint64(29))
    least = grams[16][:-8] * mix + grams[8][16:]
    least ^= least >> np.uint64(32)
    least *= odd
    least >>= np.uint64(16)
    at = np.arange(len(least), dtype=np.int32)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    inside = np.ones(len(octets), bool)
    for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
        inside[max(start, end - length + 1):end] = False
    starts = np.flatnonzero(inside[:len(at)])
    if not len(starts):
        return none
    anchor = at[starts].astype(np.int64)
    new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return anchor[new], starts[new], starts[np.r_[new[1:], len(starts)] - 1], least[starts[new]]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole rows, regrouped into runs of about RUN_BYTES of text."""
    held, size = [], 0
    for batch in batches:
        at, sizes = 0, np.cumsum(batch["text"].str.len().to_numpy())
        while at < len(batch):
            room = RUN_BYTES - size + (sizes[at - 1] if at else 0)
            to = max(at + 1, int(np.searchsorted(sizes, room)))
            held.append(batch.iloc[at:to])
            size += sizes[to - 1] - (sizes[at - 1] if at else 0)
            at = to
            if size >= RUN_BYTES or at < len(batch):
                yield pd.concat(held)
                held, size = [], 0
    if held:
        yield pd.concat(held)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(number of the first text, joined texts, their ends), of a size that suits the processor's cache."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHUNK_BYTES or i + 1 == len(texts):
            part = texts[first:i + 1]
            yield first, b"".join(part), np.cumsum([len(t) for t in part])
            first, size = i + 1, 0


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Ascending numbers as gaps, in 4 bytes each if they all fit."""
    gaps = np.diff(numbers)
    small = not len(gaps) or gaps.max() < 1 << 32
    return (b"4" if small else b"8") + gaps.astype(np.uint32 if small else np.uint64).tobytes()


def _unpack_numbers(first: int, data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint32 if data[:1] == b"4" else np.uint64, offset=1)
    return np.cumsum(np.r_[np.uint64(first), gaps.astype(np.uint64)], dtype=np.uint64)


def part_of(keys: np.ndarray, parts: int, length: int = LENGTH) -> np.ndarray:
    """The part of each ascending gram hash, such that all parts get about as many.

    Anchors have the lowest hash of ``w`` neighbouring grams. A gram is one if enough
    higher hashes surround it, which has the chance w q^(w-1) - (w-1) q^w for a share q of
    higher hashes; parts are cut at equal steps of its integral.
    """
    w = length - GRAM + 1
    q = 1 - keys.astype(np.float64) / 2 ** 48
    below = ((w + 1) * (1 - q ** w) - (w - 1) * (1 - q ** (w + 1))) / 2
    return np.clip((below * parts).astype(np.int64), 0, parts - 1)


def _key_runs(parts: int, length: int):
    """Sorted runs of (gram hash, document). A gram that a run has in several documents is settled there."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _runs(batches):
            ids = run["doc_id"].to_numpy(np.int64)
            keys, docs = [], []
            for first, octets, ends in _chunks([t.encode() for t in run["text"]]):
                at, _, _, found = find_anchors(np.frombuffer(octets, np.uint8), ends, length)
                keys.append(found)
                docs.append(ids[first + np.searchsorted(ends, at, side="right")])
            if not keys:
                continue
            keys, docs = np.concatenate(keys), np.concatenate(docs)
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            fresh = np.r_[True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])][:len(keys)]
            keys, docs = keys[fresh], docs[fresh]
            head = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
            shared = ~head | np.r_[~head[1:], False][:len(keys)]
            rows = []
            for settled, chosen in ((False, head), (True, shared)):
                k, d = keys[chosen], docs[chosen]
                part = part_of(k, parts, length)
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(k)]):
                    rows.append((part[a], settled, int(k[a]), _pack_numbers(k[a:b]), d[a:b].tobytes()))
            yield pd.DataFrame(rows, columns=["part", "settled", "first", "keys", "docs"])

    return build


def _shared_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """doc_id, key: the documents of each gram hash that more than one document has."""
    found = []
    for settled, runs in rows.groupby("settled"):
        keys = np.concatenate([_unpack_numbers(f, k) for f, k in zip(runs["first"], runs["keys"])])
        docs = np.concatenate([np.frombuffer(d, np.int64) for d in runs["docs"]])
        if not settled:
            order = np.argsort(keys)
            keys, docs = keys[order], docs[order]
            same = keys[1:] == keys[:-1]
            keep = np.r_[same, False] | np.r_[False, same]
            keys, docs = keys[keep], docs[keep]
        found.append(pd.DataFrame({"doc_id": docs, "key": keys.astype(np.int64)}))
    return pd.concat(found)


def front_code(suffixes: list[bytes]) -> tuple[bytes, list[bytes]]:
    """For each of the sorted ``suffixes``, how much it shares with the one before, and the rest."""
    shared, rests, before = bytearray(), [], b""
    for suffix in suffixes:
        n = _common(before, suffix, 0)
        shared.append(n)
        rests.append(suffix[n:])
        before = suffix
    return bytes(shared), rests


def _common(a: bytes, b: bytes, n: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, known to be ``n`` at least."""
    if a == b:
        return len(a)
    most = min(len(a), len(b))
    while n + 8 <= most and a[n:n + 8] == b[n:n + 8]:
        n += 8
    while n < most and a[n] == b[n]:
        n += 1
    return n


def merge_runs(runs: list[Iterator[tuple[bytes, int, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (suffix, prefix shared with the run's last suffix, payload).

    Yields (prefix shared with the last suffix that came out, suffix, payload).
    Each leaf knows how much its suffix shares with that last suffix. The one that
    shares more comes first; only for equal counts are bytes compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    entries = [next(run, None) for run in runs] + [None] * (leaves - len(runs))
    known = [0] * leaves
    losers = [-1] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        x, y = entries[a], entries[b]
        if y is None or (x is not None and known[a] > known[b]):
            return a, b
        if x is None or known[b] > known[a]:
            return b, a
        n = _common(x[0], y[0], known[a])
        if x[0][n:n + 1] <= y[0][n:n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    level = list(range(leaves))
    node = leaves
    while len(level) > 1:
        node //= 2
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[node:node + len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner = level[0]
    while entries[winner] is not None:
        suffix, _, payload = entries[winner]
        yield known[winner], suffix, payload
        entries[winner] = following = next(runs[winner], None)
        known[winner] = following[1] if following else 0
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _suffix_runs(parts: int, length: int):
    """Front-coded runs of the texts around shared anchors, sorted by the suffix from the anchor."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _runs(batches):
            ids, versions = run["doc_id"].to_numpy(np.int64), run["version"].to_numpy(np.int64)
            wanted = run["keys"].tolist()
            around: dict[tuple, list[tuple[int, int, int]]] = defaultdict(list)
            for first, octets, ends in _chunks([t.encode() for t in run["text"]]):
                at, low, high, keys = find_anchors(np.frombuffer(octets, np.uint8), ends, length)
                doc = np.searchsorted(ends, at, side="right")
                cuts = np.searchsorted(doc, np.arange(len(ends) + 1))
                for i in range(len(ends)):
                    a, b = cuts[i], cuts[i + 1]
                    own = np.flatnonzero(np.isin(keys[a:b].astype(np.int64), wanted[first + i])) + a
                    doc_id, version, base = int(ids[first + i]), int(versions[first + i]), int(ends[i - 1]) if i else 0
                    for m, p, q, key in zip(at[own].tolist(), low[own].tolist(), high[own].tolist(), keys[own].tolist()):
                        around[octets[m:q + length], octets[p:m], key].append((doc_id, version, p - base))
            sorted_parts, spans = defaultdict(list), defaultdict(list)
            for (suffix, before, key), found in around.items():
                least = min(found)[0]
                for doc_id, version, place in found:
                    if doc_id > least:
                        spans[doc_id, version].append((place, place + len(before) + len(suffix)))
                    else:
                        sorted_parts[key % parts].append((suffix, before, doc_id, version, place))
            rows = []
            for part, items in sorted_parts.items():
                items.sort()
                shared, rests = front_code([item[0] for item in items])
                numbers = np.array([(len(rest), len(item[1]), *item[2:]) for rest, item in zip(rests, items)], np.int64)
                data = b"".join([shared, numbers.T.tobytes(), *rests, *(item[1] for item in items)])
                rows.append((part, False, len(items), zstandard.compress(data, 3)))
            for who, found in spans.items():
                rows.append((who[0] % parts, True, 0, np.array([who, *merged(found)], np.int64).tobytes()))
            yield pd.DataFrame(rows, columns=["part", "settled", "size", "data"])

    return build


def _read_run(size: int, data: bytes) -> Iterator[tuple[bytes, int, tuple]]:
    data = zstandard.decompress(data)
    numbers = np.frombuffer(data, np.int64, 5 * size, offset=size).reshape(5, size).tolist()
    rest = 41 * size
    before, suffix = rest + sum(numbers[0]), b""
    for shared, n_rest, n_before, doc_id, version, place in zip(data[:size], *numbers):
        suffix = suffix[:shared] + data[rest:rest + n_rest]
        yield suffix, shared, (data[before:before + n_before], doc_id, version, place)
        rest, before = rest + n_rest, before + n_before


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ``spans``, ascending, with touching ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def _compare_strings(group: list[tuple[bytes, tuple]], length: int, spans: dict) -> None:
    """Among texts around one gram, mark the strings that a smaller doc_id has too."""
    if len(group) < 2:
        return
    texts: dict[tuple[bytes, bytes], int] = {}
    for suffix, (before, doc_id, _, _) in group:
        texts[before, suffix] = min(doc_id, texts.get((before, suffix), doc_id))
    first: dict[tuple[int, bytes], int] = {}
    if len(texts) > 1:
        for (before, suffix), doc_id in texts.items():
            text, gram_at = before + suffix, len(before)
            for i in range(len(text) - length + 1):
                string = gram_at - i, text[i:i + length]
                if first.get(string, doc_id) >= doc_id:
                    first[string] = doc_id
    for suffix, (before, doc_id, version, place) in group:
        text, gram_at = before + suffix, len(before)
        if texts[before, suffix] < doc_id:
            spans[doc_id, version].append((place, place + len(text)))
        elif len(texts) > 1:
            for i in range(len(text) - length + 1):
                if first[gram_at - i, text[i:i + length]] < doc_id:
                    spans[doc_id, version].append((place + i, place + i + length))


def _repeated_spans(parts: int, length: int):
    """Spans (doc_id, version, start, end) in one list for each part of the documents."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        spans: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for data in rows.loc[rows["settled"], "data"]:
            who, *found = np.frombuffer(data, np.int64).reshape(-1, 2).tolist()
            spans[tuple(who)] += map(tuple, found)
        runs = rows[~rows["settled"]]
        group: list[tuple[bytes, tuple]] = []
        for shared, suffix, payload in merge_runs([_read_run(n, d) for n, d in zip(runs["size"], runs["data"])]):
            if shared < GRAM:
                _compare_strings(group, length, spans)
                group = []
            group.append((suffix, payload))
        _compare_strings(group, length, spans)
        lists = defaultdict(list)
        for who, found in spans.items():
            lists[who[0] % parts] += [(*who, *span) for span in merged(found)]
        return pd.DataFrame([(part, np.array(found, np.int64).tobytes()) for part, found in lists.items()],
                            columns=["part", "spans"])

    return merge


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    spans = defaultdict(list)
    for data in rows["spans"]:
        for doc_id, version, start, end in np.frombuffer(data, np.int64).reshape(-1, 4).tolist():
            spans[doc_id, version].append((start, end))
    return pd.DataFrame([(*who, np.array(merged(found), np.int64).tobytes()) for who, found in spans.items()],
                        columns=["doc_id", "version", "spans"])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["found"]):
            data = text.encode()
            spans = merged([tuple(s) for part in (found if found is not None else ())
                            for s in np.frombuffer(part, np.int64).reshape(-1, 2).tolist()])
            kept, at = [], 0
            for start, end in spans:
                kept.append(data[at:start])
                at = end
            rows.append((doc_id, len(data), len(spans), b"".join([*kept, data[at:]])))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from ``docs(doc_id, text)`` every byte of a string that a smaller doc_id also has.

    Strings are ``length`` bytes of UTF-8, at least 32, within one document.
    Returns doc_id, n_bytes, n_spans (cuts) and kept (the bytes left, which may end
    inside a character). A null text is empty; rows with one id never cut each
    other; rows without an id come after all others.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc_id"),
                       text.alias("text"), F.xxhash64(text).alias("version"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key_parts = int(total * 2 / (length - GRAM + 2) / TASK_KEYS) + 1
    suffix_parts = int(total / TASK_BYTES) + 1
    shared = (docs.select("doc_id", "text").mapInPandas(_key_runs(key_parts, length), _KEY_RUNS)
              .groupBy("part").applyInPandas(_shared_keys, "doc_id long, key long")
              .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))
    spans = (docs.join(shared, "doc_id").select("doc_id", "version", "text", "keys")
             .mapInPandas(_suffix_runs(suffix_parts, length), _SUFFIX_RUNS)
             .groupBy("part").applyInPandas(_repeated_spans(suffix_parts, length), _SPAN_LISTS)
             .groupBy("part").applyInPandas(_by_document, _SPANS)
             .groupBy("doc_id").agg(F.collect_list(F.struct("version", "spans")).alias("found")))
    # Both joins need the texts by doc_id, so they share one exchange.
    own = F.transform(F.filter("found", lambda s: s["version"] == F.col("version")), lambda s: s["spans"])
    cut = (docs.join(spans, "doc_id", "left").select("doc_id", "text", own.alias("found"))
           .mapInPandas(_cut, "doc_id long, n_bytes long, n_spans long, kept binary"))
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(int(_LAST))))


def repeats_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each text of ``documents`` without passages of 50 bytes that came before."""
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
