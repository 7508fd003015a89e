"""Jobs over documents, compared with plain Python on small rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from quarry.llm import mixing, packing, quality, secret_scan, simhash, suffix_dedup
from quarry.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FILLER = " ".join(f"word{i * i % 97} and{i % 13}" for i in range(60))


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [FILLER, None, "", " \n\t", "one", "héé " * 30, FILLER, FILLER + " changed end", "x" * 5000,
             "line one is here\n" * 40, FILLER.upper(), "Ünï çødé 語 " * 20]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (200, 201)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(41)} == {0}
    assert {found[i] for i in range(100, 140)} == {100}
    assert found[201] == 200 and len(found) == 83


@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_suffix_dedup_matches_brute_force(spark, texts):
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(documents(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    first = {}
    for i, octets in enumerate(data):
        for at in range(len(octets) - 49):
            first.setdefault(octets[at:at + 50], i)
    assert len(got) == len(texts)
    for i, octets in enumerate(data):
        cut = np.zeros(len(octets), bool)
        for at in range(len(octets) - 49):
            if first[octets[at:at + 50]] < i:
                cut[at:at + 50] = True
        assert got[i]["kept"] == bytes(b for b, c in zip(octets, cut) if not c)
        assert got[i]["n_spans"] == int((np.diff(np.r_[0, cut.astype(int)]) == 1).sum())


def test_suffix_dedup_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, FILLER), (5, FILLER), (5, FILLER), (5, "other text")], "doc_id long, text string")
    kept = sorted((r["doc_id"] or -1, len(r["kept"])) for r in suffix_dedup.remove_repeats(docs).collect())
    assert kept == [(-1, 0), (5, 10), (5, len(FILLER)), (5, len(FILLER))]


def test_merge_of_sorted_runs_gives_order_and_shared_prefixes():
    rng = np.random.default_rng(1)
    runs = [sorted(bytes(rng.integers(97, 99, rng.integers(1, 9)).tolist()) for _ in range(n)) for n in (50, 0, 7, 31, 1)]

    def coded(run):
        shared, _ = suffix_dedup.front_code(run)
        return iter([(s, n, None) for s, n in zip(run, shared)])

    merged = list(suffix_dedup.merge_runs([coded(r) for r in runs]))
    assert [s for _, s, _ in merged] == sorted(s for r in runs for s in r)
    for (_, before, _), (shared, suffix, _) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([before, suffix]))


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    texts = ODD_TEXTS + [FILLER.replace("word9 ", f"changed{i} ") for i in range(12)]
    got = {r["doc_id"]: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_fingerprint_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2 ** 63, 2 ** 63, 30)
    prints = sorted({int(b) ^ int(sum(np.int64(1) << np.int64(k) for k in rng.choice(63, n, replace=False)))
                     for b in base for n in (0, 1, 3, 4, 5, 8)})
    found = simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    group = {p: p for p in prints}
    for _ in range(6):
        group = {p: min(group[q] for q in prints if ((p ^ q) & (2 ** 64 - 1)).bit_count() <= 4) for p in prints}
    assert len(found) == len(prints)
    assert len({(group[r["fingerprint"]], r["group"]) for r in found}) == len(set(group.values()))


# Credentials below are made up for the tests.
SECRETS = ['Password = "hunter2secret" and token:abc', "AKIA" + "A1B2" * 4 + " AKIAAKIA1", "f" * 24 + " " + "0" * 23,
           "secret=token: abcdefgh", "é語 api-key api_key='abc.def-gh'", None, "", "TOKEN==" + "a1" * 12 + "\npasswd: x",
           "-----BEGIN RSA PRIVATE KEY-----"]
KINDS = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
         "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def test_secrets_match_plain_patterns(spark):
    texts = SECRETS + [FILLER + " secret: " + "z" * 9]
    for row in secret_scan.secret_report(documents(spark, texts)).collect():
        found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, texts[row["doc_id"]] or "") if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), texts[row["doc_id"]]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(f[3] == k for f in found) for k in KINDS]
        assert set(listed.split(",")) - {""} <= set(row["spans"].split(","))


def test_text_full_of_secrets_is_scanned_in_linear_time(spark):
    text = "token=abcdef1 é " * 100_000
    row = secret_scan.secret_report(documents(spark, [text])).first()
    spans = ",".join(f"assign:{16 * i}:{16 * i + 13}" for i in range(100_000))
    assert row["n_assign"] == 100_000 and row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert secret_scan.secret_report(documents(spark, [])).count() == 0


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert frozenset({"api", "pik", "ike", "key"}) in secret_scan.trigram_query("token|api_?key")
    assert secret_scan.trigram_query("(token)?") == []


def test_redaction_covers_overlapping_secrets(spark):
    docs = documents(spark, ["say token=" + "ab12" * 6 + " end", "clean", None])
    scanned = secret_scan.scan_secrets(docs)
    texts = [r[0] for r in scanned.orderBy("doc_id").select(
        secret_scan.redacted(scanned["text"], scanned["secrets"])).collect()]
    assert texts == ["say [secret] end", "clean", None]


def test_mix_follows_targets(spark):
    texts = [" ".join(["w"] * n) for n in (500, 300, 200, 50, 900, 50)] + [None, "  "]
    sources = ["a", "a", "b", "b", "c", None, "c", "d"]
    rows = mixing.words_taken(documents(spark, texts, sources)).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate([500, 300, 200, 50, 900, 50, 0, 0]))
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[sources[r["doc_id"]]] += r["taken"]
        target[sources[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    # The null source (50 words, weight 2) stops at three times its size; d has no words.
    assert target == pytest.approx({"a": 1850 / 6, "b": 1850 / 3, "c": 1850 / 2, "d": 0, None: 150})
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.words_taken(documents(spark, [])).count() == 0


def test_schedule_spreads_sources_evenly(spark):
    sizes = mixing.document_sizes(documents(spark, ["w " * 100] * 40, ["a", "b"] * 20))
    mix = mixing.mix_sources(sizes, mixing.source_targets(sizes), block_words=10).toPandas()
    first = mix[mix["slot"] < 60].drop_duplicates("slot")
    assert abs((first["place"] == 0).mean() - 1 / 3) < 0.06
    assert mix["words"].sum() == pytest.approx(4000, abs=2)
    assert mix["slot"].notna().all() and mix.groupby("slot")["place"].nunique().max() == 1


def test_mix_tells_where_documents_come_up(spark):
    rows = mixing.words_taken(documents(spark, ["w " * 1024] * 40 + [None], ["a", "b"] * 20 + ["a"])).toPandas()
    assert (rows["first_slot"].notna() == (rows["taken"] > 0)).all() and rows["taken"].sum() == pytest.approx(40960, abs=2)
    early = rows[rows["first_slot"] < 12]
    assert 3 <= early["doc_id"].mod(2).eq(0).sum() <= 6 and len(early) >= 11


def _tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, packing.TOKENIZER_FILE)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path, capacity = _tokenizer(), 64
    texts = ODD_TEXTS + ["It's <|endoftext|> DON'T <|ENDOFTEXT|> stop., now. ok,\nyes!!. no",
                         "H\u0331 J\u030c T\u0308 T\u0344 W\u030a Y\u030a"]
    pieces = packing.token_pieces(documents(spark, texts), path, capacity)
    packed = packing.pack_pieces(pieces, capacity).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, rows in packed.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in rows["ids"]]).tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert rows["start"].tolist() == list(range(0, len(ids), capacity))
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= capacity
    assert packed["doc_id"].nunique() == len(texts)
    digests = packing.pack_documents(documents(spark, ["one two"]), path).first()
    assert digests["ids_crc32"] == zlib.crc32(np.array([*tokenizer.encode("one two").ids, 1], "<u4").tobytes())
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_plan_is_close_to_the_fewest_sequences():
    rng = np.random.default_rng(0)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 60), rng.integers(1, 500, 60))}
    runs = packing.plan_sequences(counts, 100)
    placed = defaultdict(int)
    for length, _, items, first, per_bin, _ in runs:
        for i in range(items):
            placed[first + i // per_bin] += length
        counts[length] -= items
    assert not any(counts.values()) and max(placed.values()) <= 100
    big = sum(n > 50 for n in placed.values())
    assert len(placed) <= 1.1 * max(sum(placed.values()) / 100, big / 2)


def test_quality_model_on_held_out_documents(spark):
    rng = np.random.default_rng(5)
    words = np.array([f"term{i}" for i in range(300)])
    texts, grades = [], []
    for i in range(400):
        body = rng.choice(words, 60).tolist()
        grade = int(rng.choice([0, 1, 2], p=[0.2, 0.2, 0.6]))
        if grade == 0:
            body[3] = body[30] = "insult"  # made up, stands for toxic words
        if grade == 1:
            body = [w + "$$$" for w in body]
        texts.append(" ".join(body))
        grades.append(grade)
    docs = documents(spark, texts + [None, ""])
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 250] + [(7, None)], "doc_id long, grade int")
    kept = {r["doc_id"] for r in quality.select_good(docs, ratings).collect()}
    held = range(250, 400)
    assert np.mean([(i in kept) == (grades[i] == 2) for i in held]) > 0.95
    rated = quality.rate_documents(docs, quality.train_quality_model(docs, ratings)).collect()
    assert all(0 <= r["expected_grade"] <= 2 for r in rated) and len(rated) == 402
    assert quality.select_good(docs, ratings.where("grade = 2")).count() == 402


def test_quality_model_learns_words_of_few_documents(spark):
    rare = range(1, 8000, 1600)
    # "insult" is made up for the test and stands for a rare toxic word.
    docs = documents(spark, [f"plain text {'insult' if i in rare else 'word'}" for i in range(8000)])
    ratings = docs.selectExpr("doc_id", "if(text like '%insult', 0, 2) grade")
    model = quality.train_quality_model(docs, ratings)
    assert model.weights[quality.TextFeatures._slot("word", "insult")] < 0


def test_anchor_hashes_spread_over_all_parts():
    octets = np.random.default_rng(5).integers(97, 123, 400_000, dtype=np.uint8)  # made-up text
    _, _, _, keys = suffix_dedup.find_anchors(octets, np.array([len(octets)]))
    sizes = np.bincount(suffix_dedup.part_of(np.sort(keys), 40), minlength=40)
    assert len(sizes) == 40 and sizes.min() > 0.8 * sizes.mean() and sizes.max() < 1.2 * sizes.mean()
