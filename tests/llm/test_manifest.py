"""Manifests against a tree built directly, level by level."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tradewind.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and every leaf's path, for trees of eight children per node."""
    paths, level, nodes = [[] for _ in leaves], 1, leaves
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            at = i // level
            start = at // 8 * 8
            path.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 8])))
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        level *= 8
    return nodes[0], paths


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) per row (doc_id, source, lang, n_chars, text)."""
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        marked = sorted(((r[0] is not None, r[0] or 0, sha(*map(encoded, r))), r) for r in by_lang[lang])
        trees.append((marked, *tree([m[0][2] for m in marked])))
    root, upper = tree([t[1] for t in trees])
    for (marked, subroot, paths), above in zip(trees, upper, strict=True):
        for ((_, _, leaf), row), path in zip(marked, paths, strict=True):
            node = leaf
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])
                node = sha(*map(encoded, (*row[:4], lower)))
            for left, right in path + above:
                node = sha(left, node, right)
            yield row[0], leaf, subroot, root, sha(*(a + b for a, b in path + above)), node, node == root


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {"a": 600, "b": 65, None: 72, "": 1}, {f"l{i}": i % 3 + 1 for i in range(70)}])
def test_equals_a_tree_built_directly(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)  # small blocks, so that several rounds are exchanged
    rows = [(i * 7 + len(lang or ""), None if i % 5 == 0 else "web", lang, i, None if i % 11 == 3 else f"Text É {i}" if i % 2 else f"text {i}")
            for lang, n in sizes.items() for i in range(n)]
    rows += [r for r in rows[:1] if len(rows) > 600] + ([(None, None, "a", None, None)] if "a" in sizes else [])
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("at", F.lit(1)).repartition(5)
    got = [tuple(r) for r in manifest.audit(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert any(not r[-1] for r in got) or len(rows) < 20


def test_empty_table(spark):
    assert manifest.audit(spark.createDataFrame([], SCHEMA)).collect() == []
