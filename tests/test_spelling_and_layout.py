"""Customers under similar spellings, and the fact clustered on several columns."""

import random
from itertools import combinations

from petmart.operators.layout import clustered, files_read_per_value
from petmart.operators.spelling import DETAILS, NAMED, candidate_pairs, similar_customers


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(chance, fields):
    """The fields with up to three random edits inside them, made up for the test."""
    fields = list(fields)
    for _ in range(chance.randrange(4)):
        i = chance.randrange(len(fields))
        text = fields[i] or ""
        at = chance.randrange(len(text) + 1)
        fields[i] = text[:at] + chance.choice(["", "é", "x"]) + text[at + chance.randrange(2):]
    return fields


def test_similar_customers_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(5)
    people = [("Anna", "Lee", "01234", "France", "Rex", None), ("Żaneta", "O'Hara", "99-100", "Poland", None, "Collie"),
              ("Bo", "Y", "1", None, None, None), ("ANNA", "lee", "01234", "France", "Rex", None)]
    rows = [(*p, ) for p in people] + [tuple(misspelt(chance, p)) for p in people * 12]
    rows += [(None, "Lee", "01234", "France", "Rex", None), ("Anna", "Lee", None, "France", "Rex", None)]
    table = [(i + 1, f"{(i * 37) % 101:03d}", *r) for i, r in enumerate(rows)]
    members = spark.createDataFrame(table, ", ".join(["customer_key int", "customer_nk string", *[f"{c} string" for c in (*NAMED, *DETAILS)]]))
    texts = sorted((nk, " ".join(f or "" for f in fields).lower()) for _, nk, *fields in table if None not in fields[:3])
    expected = {(a, b, n) for (a, x), (b, y) in combinations(texts, 2) if (n := edits(x, y)) <= 2}
    found = [tuple(r) for r in similar_customers(members).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and {n for *_, n in found} == {0, 1, 2}
    assert similar_customers(members.limit(0)).count() == 0


def test_a_filter_on_any_clustered_column_reads_few_files(spark, scratch):
    chance = random.Random(3)
    # Product 7 holds a third of the rows; some rows have no day.
    rows = [(i, chance.choice([None, *range(60)]), chance.randrange(40), chance.choice([7, *[chance.randrange(90)] * 2])) for i in range(12_000)]
    table = spark.createDataFrame(rows, "id long, day int, store int, product int")
    columns = ("day", "store", "product")
    clustered(table, columns, "id").write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    files = {}
    for name, *row in stored.select("_metadata.file_path", *table.columns).collect():
        files.setdefault(name, []).append(tuple(row))
    assert sorted(map(str, sum(files.values(), []))) == sorted(map(str, rows))
    assert max(map(len, files.values())) < 12_000 / 20 and len(files) >= 64
    got = {r.column_name: r for r in files_read_per_value(stored, columns).collect()}
    for place, column in enumerate(columns, start=1):
        values = {row[place] for row in rows} - {None}
        spans = [[row[place] for row in part if row[place] is not None] for part in files.values()]
        reads = sum(min(span) <= v <= max(span) for v in values for span in spans if span)
        assert tuple(got[column]) == (column, len(values), len(files), reads / len(values))
        assert reads / len(values) <= len(files) / 2


def test_the_keys_of_texts_are_never_broadcast(spark, capsys):
    texts = spark.sql("""SELECT * FROM VALUES (1, 'ann', 'lee', '123', 'x'), (2, 'ann', 'lee', '124', 'x'), (3, 'bob', 'ray', '9', 'y')
        AS texts(text_id, customer_first_name, customer_last_name, customer_postal_code, details)""")
    pairs = candidate_pairs(texts)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]
