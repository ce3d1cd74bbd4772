"""Near-duplicate clustering on built rows, and on the curated table against exact copies."""

from __future__ import annotations

import duckdb

from lakesift.operators.similarity import near_duplicate_clusters, verified_links
from lakesift.plans import analytics

# Made-up recall reasons for the test.
BASE = (
    "Lack of assurance of sterility: the firm received complaints about particulate matter "
    "found in vials of the injectable product distributed to hospitals and pharmacies in several "
    "states during the spring of the year, and an inspection found deviations in aseptic filling"
)


def test_near_copies_cluster_and_unrelated_do_not(spark):
    rows = [
        ("a", BASE),
        ("b", BASE.replace("spring", "summer")),
        ("c", BASE + " ."),
        ("d", "Subpotent drug: tablets tested below the labeled amount of the active ingredient at the 12 month stability point"),
        ("e", "Labeling: the carton lists the wrong expiration date for two lots"),
        ("f", None),
    ]
    df = spark.createDataFrame(rows, "id string, text string")
    out = {r.id: r.cluster for r in near_duplicate_clusters(df, "id", "text").collect()}
    assert out.get("a") == out.get("b") == out.get("c") == "a"
    assert "d" not in out and "e" not in out and "f" not in out


def test_texts_that_share_few_shingles_are_no_copies(spark):
    half = " ".join(BASE.split()[:22])
    rows = [("a", BASE), ("b", half + " while the carton lists another strength than the label of the bottle inside it"), ("c", BASE)]
    df = spark.createDataFrame(rows, "id string, text string")
    # One hash per band makes every text that shares a few shingles a candidate.
    out = near_duplicate_clusters(df, "id", "text", num_hashes=64, rows_per_band=1).collect()
    assert sorted((r.id, r.cluster, r.cluster_size) for r in out) == [("a", "a", 2), ("c", "a", 2)]


def test_chains_within_one_bucket_stay_connected(spark):
    """b is like a and like c, but a and c differ; d is like none of them."""
    texts = {"a": range(20), "b": range(2, 22), "c": range(4, 24), "d": range(15, 35)}
    shingled = spark.createDataFrame([(k, list(v)) for k, v in texts.items()], "node string, shingles array<long>")
    bands = spark.createDataFrame([(k, "0:1") for k in texts], "node string, hub string")
    links = verified_links(bands, shingled, 0.8).collect()
    assert {frozenset(r) for r in links} == {frozenset("ab"), frozenset("bc")}


def test_exact_copies_across_keys_are_clustered(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    shared = duckdb.sql(
        f"SELECT reason_for_recall FROM '{tables_dir}/curated_recalls.parquet' "
        f"WHERE reason_for_recall IS NOT NULL GROUP BY 1 "
        f"HAVING count(DISTINCT (event_id, recall_number)) > 1 LIMIT 20"
    ).fetchall()
    got = analytics.near_duplicate_reason_clusters(spark, tables_dir)
    clustered = {(r.event_id, r.recall_number): r.cluster_id for r in got.collect()}
    for (reason,) in shared:
        keys = duckdb.sql(
            f"SELECT DISTINCT event_id, recall_number FROM '{tables_dir}/curated_recalls.parquet' "
            f"WHERE reason_for_recall = $r", params={"r": reason}
        ).fetchall()
        ids = {clustered.get(k) for k in keys}
        assert None not in ids and len(ids) == 1
