"""Exact, near and passage duplicates against brute force."""

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash

from quaylake.llm import exact_dedup, simhash, substring_dedup
from quaylake.llm.components import components

ODD = [None, "", "A", "a", "a ", "É", "é", "a", "long " * 2000, "LONG " * 2000]


def test_exact_copies_agree_with_sql(docs):
    table = docs([*ODD, (3, "a"), (None, "only without id"), (None, "a")])
    database = duckdb.connect()
    database.register("documents", table.toArrow())
    expected = database.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    for bucket_keys in (1_000_000, 1):
        found = [tuple(row) for row in exact_dedup.find_copies(table, bucket_keys).collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_one_whole_row_stays_for_each_text(docs):
    rows = exact_dedup.drop_copies(docs([*ODD, (3, "a")])).collect()
    assert sorted((row.doc_id, row.text, row.key) for row in rows) == sorted(
        [(1, "", "x"), (7, "a", "x"), (4, "a ", "x"), (5, "É", "x"), (6, "é", "x"), (9, "LONG " * 2000, "x")]
    )


def test_crowded_buckets_split(spark):
    keys = spark.range(2000).selectExpr("xxhash64(id) AS key")
    places = {row.slot: (row.bits, row.bucket) for row in exact_dedup.directory(keys, 100).collect()}
    held = Counter(places[(row.key % (1 << 64)) >> (64 - exact_dedup.MOST_BITS)] for row in keys.collect())
    assert max(held.values()) <= 100
    for bits, bucket in held:
        assert bucket % (1 << (exact_dedup.MOST_BITS - bits)) == 0


def test_a_bucket_lies_in_one_partition_in_order(docs):
    table = docs([f"text {number % 400}" for number in range(1000)])
    index = exact_dedup.build_index(table, exact_dedup.directory(exact_dedup.entries(table), 20))
    parts = index.select("bucket", "key").rdd.glom().collect()
    buckets = [{row.bucket for row in part} for part in parts]
    assert sum(map(len, buckets)) == len(set.union(*buckets)) > 20
    assert all(part == sorted(part) for part in parts) and sum(map(len, parts)) == 400


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode()
    words = [word for word in words.replace(b"\t", b" ").replace(b"\n", b" ").split(b" ") if word]
    shingles = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def test_fingerprints_agree_with_plain_count(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    some = random.Random(2)
    for _ in range(200):
        text = " ".join(some.choices(["The", "the", "é", "É", "fox\n", "\tran", ""], k=some.randint(0, 40)))
        assert simhash.fingerprint_text(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("pairwise", [1, 64])
def test_groups_are_those_of_all_pairs(spark, distance, pairwise):
    some = random.Random(distance)
    points = [some.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        points.append(some.choice(points) ^ sum(1 << bit for bit in some.sample(range(64), some.randint(1, 4))))
    points = np.unique(np.array(points, np.uint64))
    least = list(range(len(points)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i in range(len(points)):
        for j in np.flatnonzero(np.bitwise_count(points ^ points[i]) <= distance).tolist():
            least[max(root(i), root(j))] = min(root(i), root(j))
    expected = Counter(frozenset(np.flatnonzero([root(j) == root(i) for j in range(len(points))]).tolist()) for i in range(len(points)))
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    groups = {}
    for row in components(simhash.links_within(table, distance, pairwise)).collect():
        groups.setdefault(row.root, set()).add(int(np.searchsorted(points, np.uint64(row.node % (1 << 64)))))
    assert {frozenset(group) for group in groups.values()} == {group for group in expected if len(group) > 1}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id * 7919 % 301 AS a", "(id + 1) * 7919 % 301 AS b")
    rows = components(chain.union(chain)).collect()
    assert len(rows) == 301 and {row.root for row in rows} == {0}


def test_near_copies_of_odd_texts(docs):
    rows = {row.doc_id: row for row in simhash.near_duplicates(docs(["b c d e", None, " \n", "B C d  e", "", "b"])).collect()}
    assert [rows[i].component_id for i in range(6)] == [0, 1, 1, 0, 1, 5]
    assert rows[1].fingerprint == 0
    kept = simhash.drop_near_copies(docs(["b c d e", None, " \n", "B C d  e", (None, "b c d e")]))
    assert sorted(map(repr, (row.doc_id for row in kept.collect()))) == ["0", "1", "None"]


def remaining(texts, length):
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                covered[i : i + length] = True
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        rest = bytes(np.frombuffer(text, np.uint8)[~covered])
        yield len(text), int(covered.sum()), runs, hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize(("merged_bytes", "text_bytes"), [(1_000_000, 250_000), (3_000, 700)])
def test_repeated_passages_agree_with_brute_force(docs, monkeypatch, merged_bytes, text_bytes):
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES", text_bytes)
    some = random.Random(5)
    words = ["".join(some.choices("abcdéfgh \n", k=some.randint(2, 9))) for _ in range(300)]
    passages = [" ".join(some.choices(words, k=k)) for k in (60, 100, 150, 300, 90)]
    texts = ["", "x" * 1000, "ab " * 300, "q" * 399, "q" * 400]
    for _ in range(60):
        text = ""
        for _ in range(some.randint(1, 4)):
            text += " ".join(some.choices(words, k=some.randint(0, 120)))
            passage = some.choice(passages)
            text += passage[some.randint(0, len(passage) // 3) : some.randint(len(passage) // 2, len(passage))]
        texts.append(text)
    texts += some.sample(texts, 10)
    rows = {row[0]: tuple(row[1:]) for row in substring_dedup.remove_repeats(docs(texts), merged_bytes=merged_bytes).collect()}
    assert [rows[i] for i in range(len(texts))] == list(remaining([text.encode() for text in texts], 400))


def test_swapped_halves_are_no_repeated_passage(docs):
    some = random.Random(5)
    texts = []
    for _ in range(5):
        first, second = ("".join(some.choices("abcdefgh ", k=200)) for _ in range(2))
        texts += [first + second, second + first]
    rows = {row[0]: tuple(row[1:]) for row in substring_dedup.remove_repeats(docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == list(remaining([text.encode() for text in texts], 400))


def test_anchors_merge_in_small_groups():
    sizes = {1: [400, 500], 2: [400, 450], 3: [900, 900, 900], 4: [400, 400], 5: [600, 600]}
    pieces = [{"anchor": anchor, "data": b"x" * size} for anchor, own in sizes.items() for size in own]
    groups = list(substring_dedup.together(pieces, most=2_000))
    assert [{piece["anchor"] for piece in group} for group in groups] == [{1, 2}, {3}, {4, 5}]
    assert [piece for group in groups for piece in group] == pieces


def test_null_rows_lose_nothing(docs):
    row = substring_dedup.remove_repeats(docs([None])).first()
    assert tuple(row)[:4] == (0, 0, 0, 0)
