"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from claimflow.llm import (decontamination, language_id, mixing, passage_dedup, quality_model, quality_rules,
                           secret_scan, sharding, simhash, suffix_dedup)
from claimflow.llm.suffix_sort import SuffixSorter

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int, seed: int = 0) -> list[tuple]:
    """Random word texts with shared passages, copies, odd white space, nulls and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeghnorstué", k=rng.randint(1, 7))) for _ in range(400)]
    shared = [" ".join(rng.choices(vocabulary, k=70)) for _ in range(3)]
    rows = []
    for i in range(n):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90)))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, 1), rng.choice(shared))
        text = rng.choice([" ", "\n", "\t "]).join(parts)
        rows.append((i, text, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), None))
    rows += [(n, None, None, None, None), (n + 1, "", "en", "a", 0), (n + 2, " \n", "en", "a", 2),
             (n + 3, rows[0][1], "en", "b", 1), (n + 4, "spam " * 300, "en", "b", 1), (None, rows[3][1], "en", "a", 1)]
    return rows + [rows[1]]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_texts(60)


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts, with columns whose names operators use for their own results."""
    return (spark.createDataFrame(rows, COLUMNS).repartition(4)
            .selectExpr("*", "1 as size", "2 as key", "3 as id", "'x' as shard"))


def as_sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_strings_match_brute_force(docs, rows):
    window = 40
    texts = [(d, (t or "").encode()) for d, t, *_ in rows]
    seen = Counter(t[i:i + window] for _, t in texts for i in range(len(t) - window + 1))
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        expected.append((doc_id, len(text), sum(gone), spans, sha(bytes(c for c, g in zip(text, gone) if not g))))
    found = suffix_dedup.remove_repeated_strings(docs, window, shard_bytes=500).drop("kept")
    assert as_sorted(found.collect()) == as_sorted(expected)


def test_a_common_line_does_not_gather_all_its_texts(spark):
    rng = random.Random(8)
    line, window = "this line of forty bytes is in all texts", 60

    def noise():
        return "".join(rng.choices("abcdefgh", k=70))

    copied = noise() + line + noise()
    texts = [noise() + line + noise() for _ in range(200)] + [copied, copied + "x", (line + "ab") * 3, "a" * 99]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    crowded = suffix_dedup.crowded_anchors(suffix_dedup.identified(docs), window, most=50)
    assert len(crowded)
    together: dict[int, set[bytes]] = {}
    for data in map(str.encode, texts):
        for key, start, run in zip(*(a.tolist() for a in suffix_dedup.segments(data, window, crowded))):
            together.setdefault(key, set()).add(data[start:start + run + window - 1])
    assert max(map(len, together.values())) <= 50
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    found = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeated_strings(docs, window, 50 * window).collect()}
    for doc_id, text in enumerate(texts):
        gone = {j for i in range(len(text) - window + 1) if seen[text[i:i + window]] > 1 for j in range(i, i + window)}
        assert found[doc_id] == len(gone)


@pytest.mark.parametrize("seed", range(8))
def test_suffix_sorting_finds_all_repeats(seed):
    rng = np.random.default_rng(seed)
    for _ in range(25):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(2, 150)).astype(np.uint8)
        depth, data = int(rng.integers(1, 12)), text.tobytes()
        seen = Counter(data[i:i + depth] for i in range(len(data) - depth + 1))
        expected = [i + depth <= len(data) and seen[data[i:i + depth]] > 1 for i in range(len(data))]
        assert SuffixSorter(text, depth, most_in_memory=9).repeated().tolist() == expected


def test_repeated_passages_match_brute_force(docs, rows):
    window, first = 40, {}
    texts = [(d, (t or "").encode().split()) for d, t, *_ in rows]
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            if doc_id is not None:
                key = tuple(words[i:i + window])
                first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, words in texts:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i:i + window])] < doc_id:
                gone[i:i + window] = [True] * window
        expected.append((doc_id, len(words), sum(gone), sha(b" ".join(w for w, g in zip(words, gone) if not g))))
    found = passage_dedup.remove_repeated_passages(docs, window).drop("kept_text")
    assert as_sorted(found.collect()) == as_sorted(expected)


def test_cover_has_every_difference():
    period, cover = passage_dedup.PERIOD, passage_dedup.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_duplicates_match_brute_force(docs, rows):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    max_bits = 6  # more than in production, so that random texts make chains
    prints = [(d, bits(t)) for d, t, *_ in rows]
    expected = []
    for doc_id, own in prints:
        group = {own}
        while more := {b for _, b in prints if b not in group and any((a ^ b).bit_count() <= max_bits for a in group)}:
            group |= more
        expected.append((doc_id, f"{own:016x}", min(d for d, b in prints if b in group and d is not None)))
    assert as_sorted(simhash.group_near_duplicates(docs, 3, max_bits).collect()) == as_sorted(expected)


def test_contamination_matches_brute_force(spark, docs, rows):
    items = [(0, " ".join(rows[0][1].split()[5:40])), (1, rows[2][1].upper()), (2, "spam"), (3, None), (4, "..."),
             (5, "never seen words"), (10, rows[6][1])]

    def words(text):
        import re
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    expected = []
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for window in {tuple(w[i:i + 10]) for i in range(max(len(w) - 9, 1))} - {()}:
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(str(item))
        expected.append((doc_id, len(own), len(hit), len(found), sha(",".join(sorted(found)).encode()), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (200_000, 0):
        found = decontamination.find_contamination(docs, benchmark, broadcast_words=limit).drop("n_near_items")
        assert as_sorted(found.collect()) == as_sorted(expected)


def test_long_texts_are_not_copied_for_each_of_their_words(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(3000)}" for _ in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    split = docs.select("doc_id", docs.doc_id.alias("doc"), decontamination.words_of(docs.text).alias("words"))
    assert decontamination.postings_of(split).columns == ["doc", "position", "term"]
    items = spark.createDataFrame([(1, " ".join(words[500:530])), (2, " ".join(words[90:80:-1]))],
                                  "item_id long, text string")
    row = decontamination.find_contamination(docs, items, broadcast_words=0).first()
    assert (row.n_words, row.n_hit, row.n_items) == (20_000, 30, 1)


def test_shards_are_even_and_keep_copies_together(docs, rows):
    found = sharding.shard_documents(docs, n_shards=4).collect()
    assert len(found) == len(rows)
    by_text, sizes = {}, Counter()
    for row in found:
        by_text.setdefault((row["size"], row.text_crc32), set()).add(row.shard)
        sizes[row.shard] += row["size"]
    assert all(len(shards) == 1 for shards in by_text.values())
    assert max(sizes.values()) <= 1.1 * min(sizes.values())
    for shard in sizes:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert {(r.doc_id, r.text_crc32) for r in found} == {(d, zlib.crc32((t or "").encode())) for d, t, *_ in rows}


def pack_one_by_one(sizes, capacity):
    """Contents of the shards when every group is put into the fullest shard with room, found by looking at all."""
    shards = []
    for size in sorted(sizes, reverse=True):
        fitting = [s for s in shards if sum(s) + size <= capacity]
        if not fitting:
            fitting = [[]]
            shards.append(fitting[0])
        max(fitting, key=sum).append(size)
    return sorted(shards)


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_packs_like_one_group_at_a_time(seed):
    rng = random.Random(seed)
    sizes = Counter(rng.choices(range(1, 40), k=rng.randint(1, 200)))
    capacity = rng.randint(40, 200)
    shards = {}
    for size, first, end, shard in sharding.best_fit(sorted(sizes.items(), reverse=True), capacity):
        shards.setdefault(shard, []).extend([size] * (end - first))
    sums = [sum(s) for s in pack_one_by_one(sizes.elements(), capacity)]
    assert sorted(map(sum, shards.values())) == sorted(sums)
    assert Counter(size for s in shards.values() for size in s) == sizes


def test_best_fit_takes_the_tightest_shard():
    runs = sharding.best_fit([(6, 1), (5, 1), (4, 1), (3, 1), (2, 1)], 10)
    assert [shard for *_, shard in runs] == [0, 1, 0, 1, 1]
    assert sharding.best_fit([(6, 3)], 10, most=2) is None


@pytest.mark.parametrize("max_bits", range(1, 8))
def test_pairs_in_reach_meet_often_enough_and_others_are_rejected(max_bits):
    sets, least = simhash.position_sets(max_bits)
    for n in range(9):
        for shared in combinations(range(8), n):
            met = sum(set(s) <= set(shared) for s in sets)
            assert met >= least if n >= 8 - max_bits else max_bits != 2 or met < least


@pytest.mark.parametrize("seed", range(20))
def test_budget_is_met_exactly_when_lengths_allow(seed):
    rng = random.Random(seed)
    lengths = rng.sample(range(1, 60), 8) + [61]
    counts = [rng.randint(1, 9) for _ in lengths]
    sums = {0}
    for length, count in zip(lengths, counts):
        sums = {s + k * length for s in sums for k in range(count + 1)}
    budget = rng.randint(0, sum(n * c for n, c in zip(lengths, counts)))
    taken = mixing.fit_budget(lengths, counts, budget)
    assert all(0 <= t <= c for t, c in zip(taken, counts))
    assert sum(n * t for n, t in zip(lengths, taken)) == max(s for s in sums if s <= budget)


def test_mix_reaches_targets_and_is_repeatable(docs, rows):
    found = mixing.mix_sources(docs)
    result = found.collect()
    assert as_sorted(result) == as_sorted(found.collect()) and len(result) == len(rows)
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    ordered = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}
    targets, open_ = {}, set(ordered)
    while open_:  # hand out shares again and again until no source is above twice its size
        rest = 1.5 * sum(sizes.values()) - sum(targets.values())
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in full} if full else share
        open_ = open_ - full if full else set()
    assert {round(r.target, 3) for r in result} == {round(t, 3) for t in targets.values()}
    assert all(0 <= r.taken <= 2 * r["size"] for r in result)
    assert sum(r.taken for r in result) == pytest.approx(sum(targets.values()), rel=0.02)


def test_quality_counts():
    text = "a b c a b c\n#1 x\n\n#1 x\n \nend"
    assert quality_rules.base_counts(text) == (11, 15, 2, 1, 6)
    assert quality_rules.base_counts("") == (0, 0, 0, 0, 0)
    assert quality_rules.divergence([1, 0], [0, 1]) == 1 and quality_rules.divergence([2, 2], [5, 5]) == 0


def test_quality_rules_reject_what_is_not_running_text(spark):
    rng = random.Random(5)
    common = "the of and to in is that it for was".split()
    prose = [" ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("aeinrst", k=6)) for _ in range(120))
             for _ in range(40)]
    shouted = " ".join(w.upper() + "!!" for w in prose[0].split())
    rows = [(i, t, "en") for i, t in enumerate([*prose, shouted, "too short", None])]
    found = {r.doc_id: r.kept for r in quality_rules.check_quality(spark.createDataFrame(
        rows, "doc_id long, text string, lang string")).collect()}
    assert found == {i: i < 40 for i in range(43)}


def test_quality_rules_reject_text_without_common_words(spark):
    rng = random.Random(6)
    common = "the of and to in is that it for was".split()

    def words(n, share):
        return " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices("aeinrst", k=6)) for _ in range(n))

    # Gibberish in ordinary lower-case letters, made up for the test, among texts with a usual share of common words.
    rows = [(i, words(300, 0.23), "en") for i in range(40)] + [(40, words(300, 0), None), (41, words(60, 0), None)]
    found = {r.doc_id: r.kept for r in quality_rules.check_quality(spark.createDataFrame(
        rows, "doc_id long, text string, lang string")).collect()}
    assert found == {i: i < 40 for i in range(42)}


def test_language_references_do_not_depend_on_partitions(spark):
    texts = [(i, f"the word{i} of text{i % 7}", "en") for i in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    expected = Counter(w for _, t, _ in texts for w in t.split())
    for parts in (1, 12):
        _, words, total = quality_rules.language_references(docs.repartition(parts, "doc_id"), n_common=9)["en"]
        assert total == 48 and words == dict(sorted(expected.items(), key=lambda w: (-w[1], w[0]))[:9])


def test_secrets_are_confirmed_by_structure():
    # All credentials here are made up for the test.
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    integers = b"".join(b"\x02\x08" + bytes([i + 1] * 8) for i in range(8))
    body = b"\x02\x01\x00" + integers
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    broken = base64.b64encode(b"\x30" + bytes([len(body) + 5]) + body).decode()
    text = f"é Password: hunter2hunter token=short AKIA{'Z' * 12} {'0af1' * 8} {header}.e30.c2ln {key} {broken}"
    n_assign, n_access, n_hex, digest, spans = secret_scan.scan_text(text)
    assert (n_assign, n_access, n_hex) == (1, 1, 1)
    kinds = [s.split(":")[0] for s in spans.split(",")]
    assert kinds == ["assign", "access", "hex", "jwt", "der_key"]
    assert spans.startswith("assign:2:25,") and digest == sha(",".join(spans.split(",")[:3]).encode())
    assert secret_scan.scan_text("")[3:] == (sha(b""), "")


def made_up_key(n_bytes: int, padded: bool) -> str:
    """A wrapped key of made-up bytes in base64, with or without padding."""
    for extra in range(3):
        secret = bytes((7 * i) % 251 for i in range(n_bytes + extra))
        body = b"\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x70\x04\x82" + len(secret).to_bytes(2, "big") + secret
        key = base64.b64encode(b"\x30\x82" + len(body).to_bytes(2, "big") + body).decode()
        if key.endswith("=") == padded:
            return key
    raise AssertionError


@pytest.mark.parametrize("padded", [True, False])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n", "\\r\\n", " \n\t"])
def test_keys_are_found_however_their_lines_are_broken(line_break, padded):
    key = made_up_key(300, padded)
    block = line_break.join(key[i:i + 64] for i in range(0, len(key), 64))
    text = f"key: -----BEGIN PRIVATE KEY-----{line_break}{block}{line_break}-----END PRIVATE KEY-----"
    at = text.index(block)
    assert secret_scan.confirmed_spans(text) == [(at, "der_key", at + len(block))]


def test_keys_are_found_next_to_other_lines():
    # All keys here are made up for the test.
    one, two = made_up_key(300, False), made_up_key(200, False)
    ssh = b"openssh-key-v1\0" + b"".join(len(p).to_bytes(4, "big") + p for p in (b"none", b"none", b""))
    ssh = base64.b64encode(ssh + b"\0\0\0\1\0\0\0\x20" + b"p" * 32 + b"\0\0\0\x42" + b"s" * 66).decode().rstrip("=")
    for keys in ([one], [one, two], [ssh], [ssh, one], [two, ssh]):
        for before in ("", "a" * 41 + "\n", "Keys\n"):
            text = before + "\n".join(keys) + "\nThen the text goes on"
            expected = [(text.index(k), "openssh_key" if k == ssh else "der_key", text.index(k) + len(k)) for k in keys]
            assert secret_scan.confirmed_spans(text) == expected
    assert secret_scan.confirmed_spans(one[:-8] + "\nThen") == []


def test_quality_network_tells_noise_from_words(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        words = ["".join(rng.choices("aeinrst", k=4)) for _ in range(60)]
        good = i % 2
        rows.append((i, " ".join(w if good else w + "***" for w in words)))
        labels.append((i, good))
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (1000, None)], "doc_id long, quality int")
    found = quality_model.score_quality(docs, labels).where("held_out").collect()
    assert found and sum(r.predicted == r.doc_id % 2 for r in found) > 0.95 * len(found)
    unlabelled = quality_model.score_quality(docs, labels.where("false")).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    letters = {"aa": "abcde", "bb": "abxyz", "cc": "éèçab"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang)
            for i, lang in enumerate(rng.choices(list(letters), k=300))]
    truth = {i: lang for i, _, lang in rows}
    docs = spark.createDataFrame([*rows, (900, "12 34 !", "aa"), (901, None, "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert found[900].lang_pred == found[901].lang_pred == "und"
    held_out = [i for i in truth if found[i].held_out]
    assert sum(found[i].lang_pred == truth[i] for i in held_out) > 0.95 * len(held_out)


@pytest.mark.parametrize("job", [
    suffix_dedup.remove_repeated_strings, passage_dedup.remove_repeated_passages, simhash.group_near_duplicates,
    sharding.shard_documents, mixing.mix_sources, quality_rules.check_quality, secret_scan.scan_secrets,
    language_id.identify_languages,
    lambda d: quality_model.score_quality(d, d.selectExpr("doc_id", "1 as quality")),
    lambda d: decontamination.find_contamination(d, d.selectExpr("doc_id as item_id", "text"))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], COLUMNS)).collect() == []


def test_pipeline_keeps_one_clean_copy(spark, docs, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    passage = rows[4][1]
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 4 not in found and 63 not in found  # the benchmark's text, and a copy of the first document
    assert found <= {r[0] for r in rows} and len(found) > 40


def test_pipeline_judges_documents_without_an_id(spark, tmp_path):
    rng = random.Random(10)
    one, two, three, leaked = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    docs = spark.createDataFrame([(5, one), (None, one), (None, two), (None, two), (None, three), (None, leaked)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert as_sorted(kept.collect()) == as_sorted([(5, one), (None, two), (None, three), (None, leaked)])
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert as_sorted(clean.collect()) == as_sorted([(5, one), (None, one), (None, two), (None, two), (None, three)])


def test_pipeline_keeps_different_texts_of_one_id_and_all_columns(spark, tmp_path):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(2)]
    rows = [(1, t, "s", i, i, i, i, i, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int, row int, copy int, times int, _id int, "
                                       "_time int")
    spark.createDataFrame([(0, "other words")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        assert as_sorted(stage(spark, docs, str(tmp_path)).collect()) == as_sorted(rows)
    mixed = corpus_pipeline.mix_by_weight(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)


def test_the_mix_counts_documents_without_an_id_one_by_one(spark, tmp_path):
    rng = random.Random(13)
    docs = spark.createDataFrame([(None, " ".join(f"w{rng.random()}" for _ in range(rng.randint(5, 40))), source)
                                  for source in "ab" for _ in range(60)], "doc_id long, text string, source string")
    target = {r.source_size: r.target for r in mixing.mix_sources(docs).collect()}
    words = Counter()
    for r in corpus_pipeline.mix_by_weight(spark, docs, str(tmp_path)).collect():
        words[r.source] += len(r.text.split())
    assert sorted(words.values()) == pytest.approx(sorted(target.values()), rel=0.02)


def test_scores_of_long_texts_do_not_depend_on_runs(monkeypatch):
    net = quality_model.train([b"good words", b"*** ###"] * 4, [1, 0] * 4, epochs=2)
    text = "".join(random.Random(1).choices("abc *#", k=5000))
    whole = net.score(text)
    monkeypatch.setattr(quality_model, "RUN", 3)
    assert net.score(text) == pytest.approx(whole, abs=1e-6)
