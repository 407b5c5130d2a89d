"""Exact and near duplicates against brute force over small made-up texts."""

import random
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from tradewind.llm.components import among, components, small_batches, without
from tradewind.llm.exact_duplicates import mark_copies, without_copies
from tradewind.llm.simhash import links, near_duplicates


def roots(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long").repartition(3)).collect()}
    expected = roots({x for p in pairs for x in p}, pairs)
    assert got == {n: r for n, r in expected.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    values = {0, -1, 1, 2**63 - 1, -(2**63)}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(6):
            value = base
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            values.add(value - 2**64 if value >> 63 else value)
    df = spark.createDataFrame([(v,) for v in values], "print long")
    for bits in (0, 1, 2, 3):
        expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        assert {tuple(r) for r in links(df, bits).collect()} == expected


def print_by_hand(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "One", "one two", "É a b c"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        for _ in range(4):
            copy = list(words)
            copy[rng.randrange(120)] = "Changed"
            texts.append(" ".join(copy))
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    prints = {i: print_by_hand(t) for i, t in rows}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", r) for i, r in roots(prints, close).items()}


def test_copies_are_kept_once_and_digests_are_only_hints(spark):
    rng = random.Random(4)
    texts = [None, "", "Ä", "ä", "A b", "a B", "ab"] + [rng.choice(["Same text", "same TEXT", "other", f"t{i}"]) for i in range(60)]
    rows = [(i, t, i % 3) for i, t in enumerate(texts)] + [(5, "a B", 9), (5, "a B", 9), (None, "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").repartition(3)
    fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[fold(t)].append(-1 if i is None else i)
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.length(t).cast("string")):
        got = mark_copies(docs, digest=digest).collect()
        assert len(got) == len(rows)
        for r in got:
            group = groups[fold(r.document.text)]
            assert (r.keep_id, r.group_size) == (max(group), len(group))
        assert sorted(fold(r.document.text) for r in got if r.kept) == sorted(groups)
        assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert without_copies(docs).columns == docs.columns and without_copies(docs).count() == len(groups)
    assert without_copies(docs.limit(0)).collect() == []


def test_later_arrivals_meet_what_the_store_remembers(spark, tmp_path):
    first = spark.createDataFrame([(1, "x"), (2, "y")], "doc_id long, text string")
    mark_copies(first, str(tmp_path / "store"))
    got = mark_copies(spark.createDataFrame([(3, "X"), (0, "y")], "doc_id long, text string"), str(tmp_path / "store"))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got.collect()} == {
        1: (3, 2, False), 2: (2, 2, True), 3: (3, 2, True), 0: (2, 2, False)}


def test_rows_are_told_apart_whatever_join_spark_chooses(spark):
    df = spark.range(5000).select("id", F.concat(F.lit("k"), F.col("id") % 1000).alias("key"))
    keys = df.where("id % 7 = 0 and id < 1000").select("key")
    wanted = {r.key for r in keys.collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for value in ("-1", threshold):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
        possible = among(df, keys, "key").collect()
        assert wanted <= {r.key for r in possible} and len(possible) < 5 * len(wanted) + 20
        assert sorted(without(df, keys, "key").collect()) == sorted(r for r in df.collect() if r.key not in wanted)
        assert without(df, keys.limit(0), "key").count() == 5000
        docs = spark.createDataFrame([(i, f"Text {i % 40}") for i in range(200)] + [(None, None), (None, "")], "doc_id long, text string")
        assert sorted(r.doc_id or -1 for r in without_copies(docs).collect()) == [-1, *range(160, 200)]


def test_texts_reach_python_in_small_batches_and_a_lower_setting_stays(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for given, kept_at in [("10000", "1000"), ("0", "1000"), ("50", "50")]:
            spark.conf.set(key, given)
            small_batches(spark)
            assert spark.conf.get(key) == kept_at
    finally:
        spark.conf.set(key, before)
