"""Conversation repair, sharding and phrases, compared with plain Python on small rows made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from quarry.llm import conversation_repair, phrases, sharding

TURNS = "conv_id long, turn long, role string, text string"
LETTERS = {(role, kind): row[i] for kind, row in enumerate(["suao", "SUAO", "0123"]) for i, role in enumerate("suax")}


def _cheapest(turns):
    """Uniform-cost search over whole edit strings. ``turns``: role initial, and 0 sound, 1 unfinished, 2 must go."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if (i, roles) in seen:
            continue
        seen.add((i, roles))
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        steps = [(cost + 5, edits + "I", i, roles + r) for r in "ua"]
        if i < len(turns):
            role, kind = turns[i]
            steps.append((cost + 2, edits + "D", i + 1, roles))
            if kind < 2:
                steps.append((cost + 5 * kind, edits + "K", i + 1, roles + role))
                steps += [(cost + 5 * kind + 1, edits + "R", i + 1, roles + r) for r in "ua"]
        for step in steps:
            if re.fullmatch("s?(ua)*u?", step[3]):
                heapq.heappush(heap, step)


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(1)
    for _ in range(300):
        turns = [(rng.choice("suuuaaax"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randint(0, 7))]
        cost, edits, roles = conversation_repair.cheapest_edits("".join(LETTERS[t] for t in turns))
        assert (cost, edits, roles.replace("-", "")) == _cheapest(turns), turns


def test_search_time_grows_with_the_conversation():
    cost, edits, _ = conversation_repair.cheapest_edits("ua" * 20_000 + "a" + "ua" * 20_000)
    assert (cost, len(edits), edits.count("D")) == (2, 80_001, 1)


# Chat turns made up for the test.
CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "Well"), (2, 5, "assistant", "Yes? \n"),
    (3, None, None, None), (3, None, "", "odd."), (3, 7, "assistant", " \t"), (3, 7, "model", "Not a known role."),
    (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's."), (4, 1, "assistant", "x" * 50_000 + "."),
    *[(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(2_500)],
]


def test_repair_report_of_odd_conversations(spark):
    turns = spark.createDataFrame(CHATS, TURNS)
    others = spark.createDataFrame([(c,) for c in (1, 2, 3, None, 4, 5, 6, 6)], "conv_id long")
    got = {r["conv_id"]: r for r in conversation_repair.repair_report(turns, others).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert len(got) == 7
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi.", "assistant:Hello!"))
    assert tuple(got[2])[1:] == (2, 0, 2, 1, 3, 6, "KDDDK", digest("user:Hi.", "assistant:Yes? \n"))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Whose?", "assistant:Nobody's."))
    assert (got[3]["blank"], got[3]["gaps"], got[3]["cost"], got[3]["audit"]) == (2, 0, 6, "DRDR")
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 2, "D", digest())
    assert got[5]["audit"] == "K" * 2_500
    assert got[5]["repaired_sha256"] == digest(*[f"{r}:{t}" for c, _, r, t in CHATS if c == 5])
    assert tuple(got[6])[1:] == (0, 0, 0, 0, 0, 0, "", digest())
    assert conversation_repair.repair_report(turns.where("false")).count() == 0


def test_shards_are_contiguous_and_nearly_equal(spark, scratch):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randint(0, 60)) for i in range(400)] + [(None, None), (7, "same"), (7, "same"), (7, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = sharding.assign_shards(docs.selectExpr("*", "1 shard", "2 slot"), 5).toPandas().sort_values(["shard", "slot"])
    assert len(got) == len(rows) and got["doc_id"].dropna().is_monotonic_increasing
    assert (got["size"] == [len((t or "").encode()) + 1 for t in got["text"]]).all()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and (sizes - sizes.mean()).abs().max() <= got["size"].max()
    for _, shard in got.groupby("shard"):
        assert shard["slot"].tolist() == list(range(len(shard)))
    sharding.write_shards(docs, f"{scratch}/shards", 3)
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.count() == len(rows) and written.select("shard").distinct().count() == 3
    assert sharding.assign_shards(docs.where("false")).count() == 0


def _phrases(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    for lang, found in counts.items():
        found = {p: c for p, c in found.items() if c >= least}
        inside = {q[i:i + k] for q in found for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if found[q[i:i + k]] == found[q]}
        scored = []
        for p, a in found.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize("group_suffixes", [50, 1_000, 10_000_000])
def test_phrases_match_brute_force(spark, group_suffixes):
    rng = random.Random(3)
    words = ["the", "The", "of", "état", "語", "new york", "new york city", "a-b", "it's", "x\x1cy", "ÜBER"]
    rows = [(rng.choice(["en", "en", "en", "fr", None]),
             "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n", " ! "]) for _ in range(80)))
            for _ in range(60)]
    rows += [("en", None), ("en", ""), ("xx", None), ("en", "the " * 3_000), ("fr", "...\n")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = phrases.collocations(docs, min_count=12, top=40, group_suffixes=group_suffixes).collect()
    assert sorted(map(tuple, got)) == sorted(_phrases(rows, 12, 40))


def test_long_texts_are_cut_between_words_only(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RUN_WORDS", 7)
    text = "a b c d e " * 9
    runs = list(phrases._runs(iter([pd.DataFrame({"lang": ["en"], "text": [text]})]), 5))
    suffixes = Counter(tuple(run.words[i] for i in row) for _, run in runs for row in zip(*run.columns))
    flat = [w.encode() for w in text.split()] + [b"\xff"] * 5
    assert len(runs) > 5
    assert suffixes == Counter(tuple(flat[i:i + 5]) for i in range(45))


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
