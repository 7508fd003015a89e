"""Pack tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
longer than a third of a sequence are matched greedily, at most two to a
sequence; shorter ones fill the tightest gap that takes them. Only the number
of pieces of each length matters for that, and there are at most ``capacity``
lengths, so the plan is made on the histogram and then joined to the pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import hash_bucket, materialize, running_total
from quarry.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PLAN = "length long, first_rank long, items long, first_bin long, per_bin long, offset long"

_CHARS_AT_ONCE = 2_000_000
_CACHED_WORDS = 2_000_000

#: The marks that join ASCII letters, U+0300 to U+036F, start with one of these in UTF-8.
_COMBINING = (b"\xcc", b"\xcd")
_LINES = bytes.maketrans(b"\n", b" ")
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\n", b"abcdefghijklmnopqrstuvwxyz ")
#: What an octet is where words are cut: a small letter, another ASCII sign that no word joins with a letter, or neither.
_LETTER, _SIGN = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = _SIGN
_KIND[ord("a"):ord("z") + 1] = _LETTER
_LATIN = 0xC3  # starts the letters from U+00C0 to U+00FF


def _keeps_case(data: bytes) -> bool:
    """Whether lower case or a cut could change the ids: it may hold a special token or a mark that joins the capital before it."""
    return any(octets in data for octets in (b"<|", *_COMBINING))


def cut_words(texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """All words of ``texts``, each with the space after it, and how many there are up to the end of each text.

    Texts are put in lower case and cut at white space and between letters and
    other signs. The tokenizer ends a token there too, so words with and without
    punctuation are looked up as one. Only an apostrophe may join the letters after it.
    """
    encoded = [text.encode() for text in texts]
    as_is = np.array([_keeps_case(data) for data in encoded])
    data = b"".join([octets.translate(_LINES if kept else _FOLD) + b" " for octets, kept in zip(encoded, as_is)])
    ends = np.cumsum([len(octets) + 1 for octets in encoded])

    def in_folded(at: np.ndarray) -> np.ndarray:
        return at[~as_is[np.searchsorted(ends, at, "right")]] if as_is.any() else at

    octets = np.frombuffer(data, np.uint8).copy()
    kind = _KIND[octets]
    latin = in_folded(np.flatnonzero(octets == _LATIN))
    second = octets[latin + 1]
    latin, second = (x[(second != 0x97) & (second != 0xB7)] for x in (latin, second))  # the signs for times and division
    octets[latin + 1] = np.where(second < 0x9F, second + 0x20, second)
    kind[latin] = kind[latin + 1] = _LETTER
    cuts = in_folded(np.flatnonzero(((kind[:-1] ^ kind[1:]) == _LETTER ^ _SIGN) & (octets[:-1] != ord("'"))))
    octets = np.insert(octets, cuts + 1, ord(" "))
    stops = np.flatnonzero(octets == ord(" ")) + 1
    offsets = np.append(0, stops).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(octets)])
    return words, np.searchsorted(stops, ends + np.searchsorted(cuts, ends - 1), "right")


class _WordNumbers(dict):
    """Numbers words as they are first looked up, and lists those that are new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class WordEncoder:
    """Token ids of texts, looking up every distinct word once.

    The vocabulary drops white space and never joins text across it, so a text's
    ids are those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.index = _WordNumbers()
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self) -> None:
        words, self.index.new = self.index.new, []
        found = self.tokenizer.encode_batch_fast([w[:-1].decode() for w in words], add_special_tokens=False)
        parts = [e.ids for e in found]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(parts), np.uint32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        if len(self.index) > _CACHED_WORDS:
            self._clear()
        words, last = cut_words(texts)
        distinct = words.dictionary_encode()
        numbers = np.fromiter(map(self.index.__getitem__, distinct.dictionary.to_pylist()), np.int64)
        if self.index.new:
            self._learn()
        at = numbers[distinct.indices.to_numpy()]
        first, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)]
        return np.split(ids, ends[last - 1][:-1])


_ENCODERS: dict[str, WordEncoder] = {}


def _batches_of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        part = batch["text"].str.len().cumsum() // _CHARS_AT_ONCE
        yield from (rows for _, rows in batch.groupby(part.to_numpy(), sort=False))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT, checksum: bool = False) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut documents that exceed ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit
    integers), or with ``checksum`` their CRC-32 as ids_crc32 instead. Each
    document ends with ``end_id``; a null text counts as empty.
    """
    *common, ids_type = PIECES.split(", ")
    columns = [*common, "ids_crc32 long" if checksum else ids_type]
    names = [column.split()[0] for column in columns]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _ENCODERS.get(tokenizer_path) or _ENCODERS.setdefault(tokenizer_path, WordEncoder(tokenizer_path))
        for part in _batches_of_texts(batches):
            rows = []
            for doc_id, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    cut = ids[start:start + capacity].tobytes()
                    rows.append((doc_id, piece, start, len(cut) // 4, zlib.crc32(cut) if checksum else cut))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, ", ".join(columns))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into as few sequences as it can.

    Returns runs (length, first_rank, items, first_bin, per_bin, offset): of the
    pieces of that length, those ranked first_rank and after fill consecutive
    sequences from first_bin on, per_bin to each, starting at offset.
    """
    left, ranks, runs = dict(counts), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, number of sequences)
    sizes: list[int] = []  # the free sizes, ascending
    bins = 0

    def put(length: int, items: int, first_bin: int, per_bin: int, offset: int) -> None:
        runs.append((length, ranks[length], items, first_bin, per_bin, offset))
        ranks[length] += items
        left[length] -= items

    def free(gap: int, first_bin: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first_bin, n))

    large = sorted(n for n in counts if 3 * n > capacity and counts[n])
    while large:
        a = large[-1]
        i = bisect_right(large, capacity - a) - 1
        if i >= 0 and large[i] == a and left[a] == 1:
            i -= 1  # a piece can't be its own partner
        b = large[i] if i >= 0 else 0
        n = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, n, bins, 1, 0)
        if b:
            put(b, n, bins, 1, a)
        free(capacity - a - b, bins, n)
        bins += n
        for length in {a, b} - {0}:
            if not left[length]:
                del large[bisect_left(large, length)]

    for length in sorted((n for n in counts if 3 * n <= capacity and counts[n]), reverse=True):
        while left[length]:
            i = bisect_left(sizes, length)
            if i == len(sizes):
                n = -(-left[length] // (capacity // length))
                free(capacity, bins, n)
                bins += n
                continue
            gap = sizes[i]
            first_bin, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[i]
            per_bin = min(gap // length, left[length])
            full = min(n, left[length] // per_bin)
            put(length, full * per_bin, first_bin, per_bin, capacity - gap)
            free(gap - per_bin * length, first_bin, full)
            free(gap, first_bin + full, n - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces(doc_id, piece, length, ...)``.

    Other columns are kept, token ids too if there are any; the rows are stored once.
    Repeated rows are packed as often as they occur. An empty table gives an
    empty result.
    """
    pieces = materialize(pieces)
    # At most one row for each length up to the capacity reaches the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spark = pieces.sparkSession
    plan = spark.createDataFrame(plan_sequences(counts, capacity), _PLAN).withColumnRenamed("length", "_length")
    hashed = F.xxhash64("doc_id", "piece")
    ranked = running_total(pieces, ["length"], hash_bucket(hashed),
                           [hashed, F.col("doc_id"), F.col("piece")], F.lit(1), "_rank")
    within = F.col("_rank") - F.col("first_rank")
    # The plan has a few runs for each possible length, whatever the number of pieces.
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (within >= 0)
                        & (within < F.col("items")))
            .withColumn("sequence_id", F.col("first_bin") + F.floor(within / F.col("per_bin")))
            .withColumn("offset", F.col("offset") + F.pmod(within, F.col("per_bin")) * F.col("length"))
            .drop("_rank", "_length", "first_rank", "items", "first_bin", "per_bin"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of ``docs(doc_id, text)`` stands in the packed sequences.

    A CRC-32 of its token ids stands in for the ids, which ``token_pieces`` gives.
    """
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, checksum=True), capacity)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
