"""Mixing: expected tokens per domain match the targets; odd tables have defined rates."""

from __future__ import annotations

import random

from tillscope.llm.mixing import mix_documents, mixture_shares


def test_targets_are_met(spark):
    """Made-up texts of three domains with vocabularies of their own."""
    pick, rows = random.Random(4), []
    for k in range(1500):
        own = "abc"[0 if k % 10 < 5 else 1 if k % 10 < 8 else 2]
        rows.append((k, " ".join(f"{own if pick.random() < 0.4 else 'x'}{pick.randint(0, 60)}" for _ in range(pick.randint(20, 90))), own))
    docs = spark.createDataFrame([(k, t, 0.5) for k, t, _ in rows] + [(-1, None, 0.1), (-2, "", None)], "doc_id long, text string, rate double")
    domains = spark.createDataFrame([(k, d) for k, _, d in rows if k % 3], "doc_id long, domain string")
    targets = {"a": 0.3, "b": 0.3, "c": 0.4}
    rated = mix_documents(docs, domains, targets, max_rate=4.0)
    found = rated.collect()
    assert len(found) == 1502 and all(0 <= r.rate <= 4 and abs(r.copies - r.rate) < 1 for r in found)
    totals = [sum(r.tokens * r.rate * r.posterior[k] for r in found) for k in range(3)]
    assert all(abs(t / sum(totals) - w) < 0.01 for t, w in zip(totals, targets.values()))
    shares = {r.domain: r for r in mixture_shares(rated, targets).collect()}
    assert all(abs(shares[k].expected - w) < 0.01 and shares[k].target == w for k, w in targets.items())
    assert abs(sum(r.available for r in shares.values()) - 1) < 1e-6
    used = {k: 0 for k in "abc"}
    for r in found:
        if r.doc_id >= 0:
            used[rows[r.doc_id][2]] += r.copies * r.tokens
    assert all(abs(used[k] / sum(used.values()) - w) < 0.06 for k, w in targets.items())


def test_few_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    domains = spark.createDataFrame([(1, "a")], "doc_id long, domain string")
    assert {tuple(r.posterior) for r in mix_documents(docs, domains, {"a": 0.5, "b": 0.5}).collect()} == {(1.0, 0.0)}
    assert {tuple(r.posterior) for r in mix_documents(docs, domains.filter("false"), {"a": 0.5, "b": 0.5}).collect()} == {(0.5, 0.5)}
    assert mix_documents(docs.filter("false"), domains, {"a": 1.0}).count() == 0
