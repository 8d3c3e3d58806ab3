"""Customer groups against a brute-force union-find."""

import pandas as pd

from eventstate.operators.components import connected_components
from eventstate.plans.graph import linked_customer_groups
from eventstate.sources.feeds import read_provisioning
from tests.helpers import prov


def brute_force(pdf: pd.DataFrame) -> dict:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    real = pdf[pdf.customer_id.notna() & (pdf.customer_id != "")]
    for c in real.customer_id:
        parent.setdefault(c, c)
    for _, group in real[real.service_id.notna()].groupby("service_id"):
        cs = list(group.customer_id)
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    out = {}
    for ms in members.values():
        for c in ms:
            out[c] = (min(ms), len(ms))
    return out


def test_groups_match_union_find(spark, small_tables):
    p = read_provisioning(spark, small_tables)
    got = {r.customer_id: (r.group_id, r.size) for r in linked_customer_groups(p).collect()}
    assert got == brute_force(p.select("service_id", "customer_id").toPandas())


def test_chain_through_three_services(spark):
    p = prov(spark, [
        ("2021-04-14T08:00:00Z", "s1", "c3", "BUSINESS"),
        ("2021-04-14T08:00:01Z", "s1", "c2", "BUSINESS"),
        ("2021-04-14T08:00:02Z", "s2", "c2", "BUSINESS"),
        ("2021-04-14T08:00:03Z", "s2", "c9", "BUSINESS"),
        ("bad time", "s3", "c9", "RESIDENTIAL"),
        ("2021-04-14T08:00:05Z", "s3", "c1", "RESIDENTIAL"),
        ("2021-04-14T08:00:06Z", "s4", "c7", "RESIDENTIAL"),
        ("2021-04-14T08:00:07Z", "s4", "", None),
        ("2021-04-14T08:00:08Z", None, "c5", "BUSINESS"),
    ])
    got = {r.customer_id: (r.group_id, r.size) for r in linked_customer_groups(p).collect()}
    assert got == {
        "c1": ("c1", 4), "c2": ("c1", 4), "c3": ("c1", 4), "c9": ("c1", 4),
        "c7": ("c7", 1), "c5": ("c5", 1),
    }


def test_long_chains_become_one_group(spark):
    """Ids fall away from the least customer, which defeats plain label propagation."""
    n = 400
    chain = [(f"c{n - i:05d}" if i else "a", f"c{n - i - 1:05d}") for i in range(n)]
    labels = connected_components(spark.createDataFrame(chain, "a string, b string")).collect()
    assert len(labels) == n + 1
    assert {r.label for r in labels} == {"a"}


def test_components_of_odd_edges(spark):
    edges = [(5, 5), (1, 2), (2, 1), (1, 2), (None, 3), (9, 8), (7, 9)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (5, 5), (7, 7), (8, 7), (9, 7)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
