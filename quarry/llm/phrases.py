"""Score phrases of words that keep together, from depth-truncated suffix subtrees.

Every word starts a suffix, cut off after five words. Suffixes are partitioned
vertically, by their first words: a prefix with more suffixes than fit a task's
memory is extended by a word until its parts fit, and small prefixes are grouped
until they fill a task. Each group builds its subtree on its own; the leaves below
a node add up to the occurrences of its phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import materialize
from quarry.sources.tables import read_table

MOST_WORDS = 5
MIN_COUNT = 100
TOP = 2_000
GROUP_SUFFIXES = 2_000_000
RUN_WORDS = 1_500_000

_SLOTS = "level int, slot int, suffixes long"
_RUNS = "lang string, part long, level int, packed binary, size int, rows int"
_NODES = "lang string, phrase string, size int, count long"

# Upper case to lower case, tabs to spaces, and what ends a piece to an octet that no UTF-8 text holds.
_BREAK = b"\xff"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)


class _Numbers(dict):
    """Numbers words in the order of their first lookup."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class _Run:
    """The suffixes of a stretch of words: ``columns[k]`` numbers the word k places on, 0 past the piece's end."""

    def __init__(self, lang: str, words: list[bytes], starts: int, depth: int):
        index = _Numbers({_BREAK: 0})
        ids = np.fromiter(map(index.__getitem__, words), np.int32, len(words))
        self.words = list(index)
        ids = np.append(ids, np.zeros(depth, np.int32))
        at = np.flatnonzero(ids[:starts])
        self.columns = [ids[at]]
        for k in range(1, depth):
            self.columns.append(np.where(self.columns[-1] == 0, 0, ids[at + k]))
        seed = zlib.crc32(lang.encode())
        self._hashes = np.fromiter((zlib.crc32(w, seed) for w in self.words), np.uint64, len(self.words))

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """A 32-bit hash of the first 1, 2, ... words of each suffix, the same in every run."""
        mixed = np.zeros(len(self.columns[0]), np.uint64)
        for column in self.columns:
            mixed = (mixed ^ self._hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            yield (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _runs(batches: Iterator[pd.DataFrame], depth: int) -> Iterator[tuple[str, _Run]]:
    """Texts of each language joined into runs of about ``RUN_WORDS`` words; a longer text is cut, its suffixes are not."""
    waiting: dict[str, list[list[bytes]]] = {}
    held = 0

    def flush() -> Iterator[tuple[str, _Run]]:
        for lang, parts in waiting.items():
            words = list(chain.from_iterable(parts))
            for at in range(0, len(words), RUN_WORDS):
                yield lang, _Run(lang, words[at:at + RUN_WORDS + depth - 1], min(RUN_WORDS, len(words) - at), depth)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = text.encode().translate(_FOLD).replace(_BREAK, b" " + _BREAK + b" ").split()
            words.append(_BREAK)
            waiting.setdefault(lang, []).append(words)
            held += len(words)
            if held >= RUN_WORDS:
                yield from flush()
                waiting, held = {}, 0
    yield from flush()


def _pack(columns: list[np.ndarray], words: list[bytes]) -> tuple[bytes, int]:
    """Numbers and the words they stand for, compressed, and their size before. Small numbers shrink best octet by octet."""
    planes = np.ascontiguousarray(np.stack(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T)
    data = planes.tobytes() + _BREAK.join(words)
    return pa.compress(data, codec="zstd", asbytes=True), len(data)


def _unpack(data: bytes, size: int, columns: int, rows: int) -> tuple[np.ndarray, list[bytes]]:
    data = pa.decompress(data, size, codec="zstd", asbytes=True)
    cut = columns * rows * 4
    planes = np.frombuffer(data[:cut], np.uint8).reshape(4, -1).T
    return np.ascontiguousarray(planes).view("<i4").reshape(columns, rows), data[cut:].split(_BREAK)


def _plan(docs: DataFrame, depth: int, group_suffixes: int) -> np.ndarray:
    """``plan[level, slot]``: the group of the prefixes hashed to a slot, or -1 where they need another word.

    There are a few slots for each group that a task can hold, so the plan is
    about a millionth of the text.
    """
    octets = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slots = 1 << max(10, int(4 * octets / group_suffixes).bit_length())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((depth, slots), np.int64)
        for _, run in _runs(batches, depth):
            for level, hashed in enumerate(run.prefix_hashes()):
                totals[level] += np.bincount(hashed % slots, minlength=slots)
        level, slot = np.nonzero(totals)
        yield pd.DataFrame({"level": level, "slot": slot, "suffixes": totals[level, slot]})

    found = docs.mapInPandas(count, _SLOTS).groupBy("level", "slot").agg(F.sum("suffixes").alias("suffixes")).toPandas()
    totals = np.zeros((depth, slots), np.int64)
    totals[found["level"].to_numpy(), found["slot"].to_numpy()] = found["suffixes"]
    # Copies of one whole suffix are a single row of a run, so the last level needs no further cut.
    plan = np.where(totals[:-1] > group_suffixes, 0, totals[:-1]).cumsum(axis=1) // group_suffixes
    plan[totals[:-1] > group_suffixes] = -1
    last = totals[-1:].cumsum(axis=1) // group_suffixes
    return np.concatenate([plan, last]).astype(np.int32)


def _sorted_runs(docs: DataFrame, plan: np.ndarray) -> DataFrame:
    """The distinct suffixes of each run with their counts, sorted, one row for each group that they fall into."""
    depth, slots = plan.shape

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, run in _runs(batches, depth):
            if not len(run.columns[0]):
                continue
            part = np.full(len(run.columns[0]), -1, np.int64)
            for level, hashed in enumerate(run.prefix_hashes()):
                group = plan[level, hashed % slots]
                part = np.where((part < 0) & (group >= 0), group.astype(np.int64) * depth + level, part)
            keys = [*_sort_keys(run.columns, len(run.words)), part]
            order = np.lexsort(keys)
            columns, part = [c[order] for c in run.columns], part[order]
            first = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in [*columns, part]], axis=0)])
            counts = np.diff(np.r_[first, len(order)])
            columns, part = [c[first] for c in columns], part[first]
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                used, ids = np.unique(np.stack([c[a:b] for c in columns]), return_inverse=True)
                numbers = [*(ids.reshape(depth, -1) + (used[0] != 0)), counts[a:b]]
                packed, size = _pack(numbers, [run.words[i] for i in used if i])
                rows.append((lang, part[a], part[a] % depth, packed, size, b - a))
            yield pd.DataFrame(rows, columns=["lang", "part", "level", "packed", "size", "rows"])

    return docs.mapInPandas(sort, _RUNS)


def _sort_keys(columns: list[np.ndarray], numbers: int) -> list[np.ndarray]:
    """As few sort keys as hold all columns, the last one leading."""
    bits = max(1, int(numbers).bit_length())
    keys, room = [], 0
    for column in columns:
        if room < bits:
            keys.append(np.zeros(len(column), np.int64))
            room = 63
        keys[-1] = (keys[-1] << bits) | column
        room -= bits
    return keys[::-1]


def _subtree(min_count: int, depth: int):
    """Count the nodes of one group's subtree, whose prefixes have ``level`` + 1 words."""
    def count(runs: pd.DataFrame) -> pd.DataFrame:
        index = _Numbers({_BREAK: 0})
        parts = []
        for data, size, rows in zip(runs["packed"], runs["size"], runs["rows"]):
            packed, words = _unpack(data, size, depth + 1, rows)
            numbers = np.fromiter(chain([0], map(index.__getitem__, words)), np.int32, len(words) + 1)
            parts.append(np.concatenate([numbers[packed[:depth]], packed[depth:]]))
        table = np.concatenate(parts, axis=1)
        del parts
        table = table[:, np.lexsort(_sort_keys(list(table[:depth]), len(index)))]
        columns, leaves = table[:depth], table[depth].astype(np.int64)
        names = list(index)
        lang, level = runs["lang"].iloc[0], runs["level"].iloc[0]
        # The root's count is a part of all words of the language.
        found = [(lang, "", 0, int(leaves.sum()))]
        starts_node = np.zeros(len(leaves), bool)
        starts_node[0] = True
        for size, column in enumerate(columns, 1):
            starts_node[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(starts_node)
            totals = np.add.reduceat(leaves, first)
            # Nodes above the group's prefixes go on in other groups, so only the sum over groups can be judged.
            keep = (column[first] > 0) & ((totals >= min_count) | (size <= level))
            for row, total in zip(first[keep], totals[keep]):
                found.append((lang, b" ".join([names[c[row]] for c in columns[:size]]).decode(), size, int(total)))
        return pd.DataFrame(found, columns=["lang", "phrase", "size", "count"])

    return count


def phrase_counts(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT,
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """lang, phrase, size and count of all phrases in ``docs(lang, text)`` found ``min_count`` times or more.

    Phrases have up to ``most_words`` words and never cross ``. , ; : ! ?`` or a
    line end; A-Z count as a-z. Overlapping occurrences all count. The row of
    size 0 has the number of words of the language. A null language is ``und``;
    null texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text")).where("text is not null")
    runs = _sorted_runs(texts, _plan(texts, most_words, group_suffixes))
    nodes = runs.groupBy("lang", "part").applyInPandas(_subtree(min_count, most_words), _NODES)
    return (nodes.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= min_count) | (F.col("size") == 0)))


def _words(phrase: str, first: str, size: str) -> F.Column:
    return F.array_join(F.slice(F.split(phrase, " ", -1), F.expr(first), F.expr(size)), " ")


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of a occurrences, cut in two parts of l and r occurrences, scores
    floor(1000 * a * n / (l * r)), n being the words of the language; its lowest
    score counts, at the earliest such cut. A phrase that never occurs outside
    some longer phrase is left out. Returns lang, rank, phrase, a, l, r, n, score;
    ties go to more occurrences, then to the phrase in UTF-8 order.
    """
    counts = materialize(phrase_counts(docs, most_words, min_count, group_suffixes))
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    phrases = counts.where("size > 0")
    longer = phrases.where("size > 2")
    inside = (longer.withColumn("words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("words") + 1)))
              .select("lang", "count", _words("phrase", "from", "words").alias("phrase")).distinct())
    candidates = phrases.where("size > 1").join(inside, ["lang", "phrase", "count"], "left_anti")
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", _words("phrase", "1", "cut")).withColumn("right", _words("phrase", "cut + 1", "size")))
    scored = (cuts.join(part.withColumnsRenamed({"part": "left", "part_count": "l"}), ["lang", "left"])
              .join(part.withColumnsRenamed({"part": "right", "part_count": "r"}), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(1000BD * count * n) div (cast(l as decimal(19)) * r)")))
    lowest = F.min(F.struct("score", "cut", "l", "r", "n")).alias("lowest")
    best = scored.groupBy("lang", "phrase", F.col("count").alias("a")).agg(lowest).select("lang", "phrase", "a", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The leading phrases of the whole ``documents`` table, by language."""
    return collocations(read_table(spark, base, "documents"))
