"""Connected components checked against a plain union-find."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from lakesift.operators.graph import connected_components, linked_components
from lakesift.plans import analytics
from tests.compare import assert_same_rows, spark_rows

FIRM_KEY_SQL = (
    "trim(regexp_replace(lower(nfc_normalize(recalling_firm)), "
    "'[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+', ' ', 'g'), ' ')"
)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = defaultdict(list)
    for node, hub in edges:
        find(node)
        by_hub[hub].append(node)
    for nodes in by_hub.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    out = []
    for group in members.values():
        label = min(group)
        out += [(n, label, len(group)) for n in group]
    return out


def test_chain_needs_several_rounds(spark):
    # A chain a-b-c-d linked through hubs h1, h2, h3, plus a lone node.
    edges = [("d", "h3"), ("c", "h3"), ("c", "h2"), ("b", "h2"), ("b", "h1"), ("a", "h1"), ("z", "h9")]
    df = spark.createDataFrame(edges, "node string, hub string")
    assert_same_rows(spark_rows(connected_components(df)), _components(edges))


def test_long_chain_and_hot_hub(spark):
    # 1,000 nodes in a chain of hubs, and one hub that most nodes carry.
    chain = [(i + d, f"c{i}") for i in range(1000) for d in (0, 1)]
    crowd = [(5000 + i, "crowd") for i in range(3000)] + [(5000, "door"), (9000, "door")]
    df = spark.createDataFrame(chain + crowd, "node long, hub string")
    assert_same_rows(spark_rows(connected_components(df)), _components(chain + crowd))


def test_links_with_self_and_null_ends(spark):
    links = spark.createDataFrame([(3, 3), (2, 1), (None, 7), (1, 2)], "left int, right int")
    assert sorted(map(tuple, linked_components(links).collect())) == [(1, 1), (2, 1), (3, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_recall_events(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    edges = duckdb.sql(
        f"SELECT DISTINCT event_id, code FROM (SELECT event_id, unnest(string_split(product_ndc, '|')) AS code "
        f"FROM '{tables_dir}/curated_recalls.parquet' WHERE product_ndc IS NOT NULL) WHERE code <> ''"
    ).fetchall()
    assert_same_rows(spark_rows(analytics.linked_recall_events(spark, tables_dir)), _components(edges))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_firm_entity_resolution(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    edges = duckdb.sql(
        f"SELECT DISTINCT firm_key, labeler FROM (SELECT {FIRM_KEY_SQL} AS firm_key, "
        f"split_part(unnest(string_split(product_ndc, '|')), '-', 1) AS labeler "
        f"FROM '{tables_dir}/curated_recalls.parquet' "
        f"WHERE recalling_firm IS NOT NULL AND product_ndc IS NOT NULL) WHERE labeler <> ''"
    ).fetchall()
    assert_same_rows(spark_rows(analytics.firm_entity_resolution(spark, tables_dir)), _components(edges))
