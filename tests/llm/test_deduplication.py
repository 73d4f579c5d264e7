"""Deduplication against brute-force versions written out in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from petmart.llm import exact_dedup, line_dedup, simhash, substring_dedup
from tests.llm.texts import documents, random_rows

UPPER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shared_lines_stay_in_the_smallest_id(spark):
    rows = [*random_rows(1), (500, "  A Shared line\t\nshort\nshort"), (501, "a shared LINE\nshort")]
    first = {}
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\n\x0b\f\r").translate(UPPER)
            if len(key) >= 10:
                holders[key].add(doc)
                first[key] = min(first.get(key, doc), doc)
    expected = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\f\r").translate(UPPER) for line in lines]
        kept = [line for line, k in zip(lines, keys, strict=True) if len(holders[k]) < 2 or first[k] == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    docs = documents(spark, rows)
    cleaned = line_dedup.drop_shared_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(map(tuple, cleaned.select("doc_id", "n_lines", "n_dropped", "text").collect())) == sorted(expected)


@pytest.mark.parametrize(("capacity", "key_bits"), [(1_000_000, 64), (2, 64), (2, 3)])
def test_exact_copies_form_groups_even_when_buckets_split_and_keys_collide(spark, capacity, key_bits):
    rows = [*random_rows(2, n=20), *[(i, "Copied") for i in range(100, 130)], *[(i, f"Pair {i // 2}") for i in range(200, 240)]]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[(text or "").translate(UPPER)].append(doc)
    expected = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, max(ids), len(ids), i == max(ids), digest) for i in ids]
    found = exact_dedup.exact_duplicates(documents(spark, rows), bucket_capacity=capacity, key_bits=key_bits)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("window", [2, 6])
def test_repeated_passages_are_removed_whole(spark, window):
    rows = random_rows(3, n=40, vocabulary=400)[:-1]  # a repeated row is the next test's
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    starts = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    expected = []
    for doc, own in words.items():
        gone = {i + k for i in range(len(own) - window + 1) if starts[tuple(own[i:i + window])] > 1 for k in range(window)}
        expected.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    cleaned = substring_dedup.drop_repeated_passages(documents(spark, rows), window)
    assert sorted(map(tuple, cleaned.select("doc_id", "n_words", "n_removed", "text").collect())) == sorted(expected)


def test_repeated_rows_are_repeated_passages(spark):
    cleaned = substring_dedup.drop_repeated_passages(documents(spark, [(1, "a b c d"), (1, "a b c d"), (2, "e f g h")]), 3)
    assert sorted((r.doc_id, r.n_removed, r.text) for r in cleaned.collect()) == [(1, 4, ""), (1, 4, ""), (2, 0, "e f g h")]


def slow_fingerprint(text):
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_rows():
    """Long texts with a word changed here and there, so that chains of near copies arise."""
    rows, number = [], 0
    rng = np.random.default_rng(5)
    for base in range(12):
        words = [f"v{w}" for w in rng.integers(0, 5000, 900)]
        for _ in range(10):
            rows.append((number * 7 % 120, " ".join(words)))
            words[int(rng.integers(0, 900))] = f"changed{number}"
            number += 1
    return [*rows, *[(i + 1000 if i is not None else None, t) for i, t in random_rows(4, n=10)]]


def test_near_duplicates_are_linked_components(spark):
    rows = near_rows()
    prints = {doc: slow_fingerprint(text) for doc, text in rows}
    component = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a], changed = component[b], True
    docs = documents(spark, rows)
    found = simhash.near_duplicates(docs).select("doc_id", simhash.hex_fingerprint("fp"), "component_id").collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(d, f"{p:016x}", component[d]) for d, p in prints.items()}
    assert len(set(component.values())) < len(component) - 50
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(component.values())


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert substring_dedup.drop_repeated_passages(none, 5).count() == 0
    assert simhash.near_duplicates(none).count() == 0


def test_rows_without_an_id_are_kept(spark):
    docs = documents(spark, [(None, "one line of text"), (3, "one line of text"), (4, "one line of text")])
    assert {(r.doc_id, r.n_dropped) for r in line_dedup.drop_shared_lines(docs).collect()} == {(None, 0), (3, 0), (4, 1)}
    assert {(r.doc_id, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()} == {(None, False), (3, False), (4, True)}
    assert sorted((r.doc_id or 0) for r in simhash.drop_near_duplicates(docs).collect()) == [0, 3]
