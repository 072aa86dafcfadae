"""Closing a period equals closing its dates one after another."""

from __future__ import annotations

from tests.support import products_frame, rows_of, ts, tx_frame
from tillscope.plans import stores


def test_reports_count_the_alerts_stored_up_to_their_date(spark, scratch):
    def sale(i, when, amount=10.0, qty=1):
        return (f"T{i}", "C1", "P1", qty, amount, ts(when), "cash", "North", ts(when))

    history = [sale(i, "2024-10-01 10:00:00", 10.0 + i % 3) for i in range(30)]
    risky = sale(51, "2024-11-01 09:00:00", 2000.0, 11)
    rows = [*history, risky, risky, sale(52, "2024-11-01 10:00:00"), sale(53, "2024-11-03 23:59:59", 3000.0, 12), sale(54, "2024-11-04 00:00:00", 4000.0, 12)]
    tx, products = tx_frame(spark, rows), products_frame(spark, [("P1", "Lamp", "Home", 9.0, 3)])

    def close(start, end, folder):
        return stores.close_days(tx, products, start, end, f"{scratch}/{folder}/alerts", f"{scratch}/{folder}/reports")

    got = sorted(rows_of(close("2024-11-01", "2024-11-03", "a").select("report_date", "total_transactions", "top_product", "fraud_alerts_count")))
    assert got == [("2024-11-01", 3, "Lamp", 1), ("2024-11-02", 0, "N/A", 1), ("2024-11-03", 1, "Lamp", 2)]
    again = close("2024-11-01", "2024-11-03", "a")
    assert sorted(r.fraud_alerts_count for r in again.collect()) == [1, 1, 2]
    assert stores.read_alerts(spark, f"{scratch}/a/alerts").count() == 2
