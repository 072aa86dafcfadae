"""Refreshing sales reports touches exactly the dates whose input changed."""

from __future__ import annotations

from tests.support import products_frame, rows_of, same_rows, ts, tx_frame
from tillscope.plans import changed_dates, stores

CATALOG = [("P1", "Lamp", "Home", 9.0, 3), ("P2", "Radio", "Audio", 20.0, 3)]


def sale(i, day, amount=10.0, product="P1", customer="C1"):
    return (f"T{i}", customer, product, 1, amount, ts(f"{day} 10:00:00"), "cash", "North", ts("2024-06-01 00:00:00"))


def test_only_changed_dates_are_computed_again(spark, scratch):
    path, runs = f"{scratch}/reports", iter(range(1, 20))
    state = {}

    def refresh(rows, catalog=CATALOG):
        """The dates computed by this run; the store must always equal a full computation."""
        run = next(runs)
        tx, products = tx_frame(spark, rows), products_frame(spark, catalog)
        stored = changed_dates.refresh_sales_reports(tx, products, f"2024-07-{run:02d} 00:00:00", path)
        full = stores.sales_report_rows(tx, products, "2024-07-01 00:00:00").select(*stored.columns)
        assert same_rows(rows_of(stored.drop("created_at")), rows_of(full.drop("created_at")))
        made = {str(r.report_date): r.created_at.day for r in stored.collect()}
        state.update(made)
        return {d for d, day in made.items() if day == run}

    first = [sale(1, "2024-05-01"), sale(2, "2024-05-02"), sale(3, "2024-05-03", product="P2"), sale(4, "2024-05-04")]
    assert refresh(first) == {f"2024-05-0{d}" for d in (1, 2, 3, 4)}
    assert refresh(list(reversed(first))) == set()
    repeated = [*first, first[0], first[0]]
    assert refresh(repeated) == {"2024-05-01"}
    assert refresh([*repeated[:1], *repeated[1:4], first[0]]) == {"2024-05-01"}
    moved_null = [sale(1, "2024-05-01"), sale(2, "2024-05-02", customer=None), *first[2:]]
    assert refresh(moved_null) == {"2024-05-01", "2024-05-02"}
    assert refresh(moved_null[:3]) == set()  # the last date has no sales left
    assert refresh(moved_null[:3], [*CATALOG[:1], ("P2", "Radio", "Sound", 20.0, 3)]) == {f"2024-05-0{d}" for d in (1, 2, 3)}
    assert refresh([]) == set()
    assert refresh(first) == {f"2024-05-0{d}" for d in (1, 2, 3, 4)}


def test_checksum_tells_where_a_null_stands(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "x", None)], "g int, a string, b string")
    sums = rows.groupBy("g").agg(changed_dates.rows_checksum(("a", "b")).alias("s"))
    assert sums.select("s").distinct().count() == 2
