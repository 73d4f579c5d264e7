"""Sales appended to a stored star, and two versions of a star compared."""

import datetime as dt
import itertools

import pytest

from petmart.model import RAW_COLUMNS
from petmart.operators import star as star_ops
from petmart.operators.changes import member_changes
from petmart.operators.keys import add_natural_keys
from petmart.operators.quality import total_mismatch
from petmart.operators.staging import stage
from petmart.plans import append, build, refresh
from petmart.sinks.store import TableStore
from tests.rows import golden, raw_rows


def deliver(spark, folder, name, records):
    """Add a CSV file with the given records to the delivered lines."""
    lines = [",".join(RAW_COLUMNS)] + [",".join(r.get(c, "") for c in RAW_COLUMNS) if isinstance(r, dict) else r for r in records]
    spark.createDataFrame([(name, dt.datetime(2025, 1, 1), i, line) for i, line in enumerate(lines, start=1)],
                          "file_name string, arrived_at timestamp, line_no long, line string"
                          ).write.mode("append").parquet(f"{folder}/landing_lines.parquet")


KNOWN = {"id": "1", "customer_first_name": "Ann", "customer_last_name": "Lee", "product_name": "Ball", "product_category": "Toy",
         "product_brand": "A", "sale_date": "1/1/2021", "sale_total_price": "4.50", "sale_quantity": "2"}
NEW = {**KNOWN, "id": "x2", "customer_first_name": "Zoe", "product_name": "Bell", "sale_date": "2/2/2025"}


def tables(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in star_ops.STAR_TABLES}


def test_delivered_sales_join_the_stored_star(spark, scratch, monkeypatch):
    golden(spark).write.parquet(f"{scratch}/mock_data.parquet")
    deliver(spark, scratch, "in/b.csv", [KNOWN, "7,short", NEW])
    store = append.grown_star(spark, scratch)
    before = tables(store)

    with monkeypatch.context() as broken:
        broken.setattr(TableStore, "commit", lambda *_, **__: pytest.fail("stopped before the commit"))
        with pytest.raises(BaseException, match="stopped"):
            append.warehouse_append(spark, scratch)
    assert tables(store) == before

    facts = {r.sale_key: r for r in append.warehouse_append(spark, scratch).collect()}
    assert sorted(facts) == [7, 8] and facts[8].source_sale_id is None and facts[7].sale_total_price == 4.5
    after = tables(store)
    assert all(set(before[name]) <= set(after[name]) for name in before)
    customers = {r.customer_first_name: r.customer_key for r in store.read("dim_customers").collect()}
    assert facts[7].customer_key == customers["Ann"] and facts[8].customer_key == customers["Zoe"] == 4
    assert {n: len(after[n]) - len(before[n]) for n in after} == {
        "dim_customers": 1, "dim_sellers": 0, "dim_suppliers": 1, "dim_stores": 1, "dim_products": 1, "dim_dates": 1, "fact_sales": 2}
    assert [r.raw_text for r in store.read("quarantined_records").collect()] == ["7,short"]

    append.warehouse_append(spark, scratch)
    assert tables(store) == after
    # A file delivered later, although first by name, goes on from the last keys.
    deliver(spark, scratch, "in/a.csv", [NEW, {**NEW, "customer_first_name": "Al"}])
    facts = {r.sale_key: r.customer_key for r in append.warehouse_append(spark, scratch).collect()}
    assert facts[9] == 4 and facts[10] == 5 and len(facts) == 4
    # The star of the raw sales alone is another one and stays as it was.
    assert build.ensure_star(spark, scratch).fact_sales.count() == 6


def test_refreshed_marts_equal_marts_of_the_whole_star(spark, scratch, monkeypatch):
    def marts(store):
        return {name: sorted(map(str, store.read(name).collect())) for name in build.MART_TABLES}

    golden(spark).write.parquet(f"{scratch}/mock_data.parquet")
    undated = {**NEW, "customer_first_name": "Una", "sale_date": ""}
    deliver(spark, scratch, "in/a.csv", [KNOWN, NEW, undated, {**NEW, "supplier_name": "Alder", "sale_total_price": "0.005"}])
    store = refresh.growing_marts(spark, scratch)
    first = marts(store)
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "publish_sorted_tables", lambda *_, **__: pytest.fail("stopped before the commit"))
        with pytest.raises(BaseException, match="stopped"):
            refresh.mart_refresh(spark, scratch)
    assert marts(store) == first

    sizes = refresh.mart_refresh(spark, scratch).collect()
    assert len(sizes) == 6 and len({r.revenue_after for r in sizes}) == 1
    assert all(r.revenue_after > r.revenue_before for r in sizes)
    whole = build.mart_ops.build_marts(build.published_star(append.grown_star(spark, scratch)))
    assert marts(store) == {name: sorted(map(str, mart.collect())) for name, mart in whole.items()}
    again = refresh.mart_refresh(spark, scratch).collect()
    assert all(r.rows_before == r.rows_after and r.revenue_before == r.revenue_after for r in again)


def test_changed_members_are_listed_with_their_columns(spark):
    schema = "nk string, key int, b string, a int"
    old = spark.createDataFrame([("same", 1, None, 1), ("gone", 2, "x", 1), ("other", 3, "x", None)], schema)
    new = spark.createDataFrame([("same", 2, None, 1), ("more", 3, "x", 1), ("other", 1, "X", 0)], schema)
    listed = {(r.natural_key, r.change, tuple(r.changed_columns)) for r in member_changes(old, new, "nk", ("key",)).collect()}
    assert listed == {("gone", "removed", ()), ("more", "added", ()), ("other", "changed", ("a", "b"))}
    swapped = {(r.natural_key, r.change) for r in member_changes(new, old, "nk", ("key",)).collect()}
    assert swapped == {("gone", "added"), ("more", "removed"), ("other", "changed")}
    assert member_changes(old, old, "nk").count() == 0


def test_amounts_are_rounded_once(spark):
    sale = {"product_name": "Ball", "product_category": "Toy", "product_price": "1.0049999", "sale_quantity": "1", "sale_total_price": "1.00"}
    staged = stage(raw_rows(spark, [{"source_row_id": i, **sale} for i in (1, 2)]))
    assert total_mismatch(staged).first().under_rows == 0
    assert star_ops.dim_products(add_natural_keys(staged)).first().product_price == 1.0


def test_refreshed_members_are_compared(spark, scratch):
    golden(spark).write.parquet(f"{scratch}/mock_data.parquet")
    deliver(spark, scratch, "in/a.csv", [{**NEW, "product_name": "Ball", "product_color": "blue", "product_price": "30"}])
    changes = {(r.table_name, r.change, tuple(r.changed_columns)) for r in build.star_changes(spark, scratch).collect()}
    assert ("dim_products", "changed", ("product_price",)) in changes and ("dim_customers", "added", ()) in changes
    assert not any(c == "removed" for _, c, _ in changes)


def test_every_dated_sale_has_the_address_of_its_day(spark):
    from petmart.operators.history import customer_history, sales_by_address
    rows = [("1/1/2021", "FR"), ("1/1/2021", None), ("3/1/2021", "ES"), ("2/1/2021", None), ("4/1/2021", "FR"), (None, "IT"), ("4/1/2021", "ES")]
    keyed = add_natural_keys(stage(raw_rows(spark, [
        {"source_row_id": i, "customer_first_name": "Ann", "sale_date": d, "customer_country": c, "sale_total_price": "1.005"}
        for i, (d, c) in enumerate(rows)])))
    got = {r.sale_key: (r.version_no, r.customer_country, r.sale_total_price) for r in sales_by_address(keyed).collect()}
    assert got == {0: (1, "FR", 1.01), 1: (1, "FR", 1.01), 3: (1, "FR", 1.01), 2: (2, "ES", 1.01), 4: (2, "ES", 1.01), 6: (2, "ES", 1.01)}
    versions = customer_history(keyed).select("version_no", "valid_from", "valid_to").orderBy("version_no").collect()
    assert [tuple(v) for v in versions] == [(1, dt.date(2021, 1, 1), dt.date(2021, 2, 28)), (2, dt.date(2021, 3, 1), None)]


def expected_companions(purchases, k):
    buyers = {}
    for customer, product in purchases:
        buyers.setdefault(product, set()).add(customer)
    everyone, rows = len({c for c, _ in purchases}), set()
    for p, own in buyers.items():
        found = sorted((-len(own & theirs), q) for q, theirs in buyers.items() if q != p and own & theirs)
        for place, (n, q) in enumerate(found[:k], start=1):
            rows.add((p, place, q, -n, round(-n / len(own), 9), round(-n / len(own) / (len(buyers[q]) / everyone), 9)))
    return rows


@pytest.mark.parametrize("block", [3, 200])
def test_companions_equal_a_plain_count(spark, monkeypatch, block):
    from petmart.operators import affinity
    monkeypatch.setattr(affinity.common_customers, "__defaults__", (block,))
    # Customer 0 buys everything and everybody buys product 1.
    purchases = [(0, p) for p in range(40)] + [(c, 1) for c in range(50)] + [
        (c, p) for c, p in itertools.product(range(1, 50), range(2, 40)) if (c * 7 + p * 11) % 13 < 2] + [(99, 77)]
    table = spark.createDataFrame(purchases * 2, "customer_key int, product_key int")
    companions = affinity.also_bought(table, 4)
    got = {(*r[:4], round(r.share, 9), round(r.lift, 9)) for r in companions.collect()}
    assert got == expected_companions(purchases, 4)
    plan = companions._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_pairs_of_products_are_counted_where_they_are_made(spark):
    from petmart.operators import affinity
    baskets = spark.createDataFrame([(1, [1, 2, 3]), (2, [2, 3]), (3, [3]), (4, []), (None, [1, 2])], "customer_key int, basket array<int>")
    pairs = affinity.common_customers(baskets)
    assert {tuple(r)[1:] for r in pairs.collect()} == {(1, 2, 1), (2, 1, 1), (1, 3, 1), (3, 1, 1), (2, 3, 2), (3, 2, 2)}
    # Only baskets are sent: nothing is between making the pairs and counting them.
    assert pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
