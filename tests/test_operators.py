"""Id assignment and as-of scans against brute force on generated rows."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from ledgerflow.operators import matching, sequence
from ledgerflow.plans.changes import lifetimes, spread


def test_assign_ids_independent_of_partitioning(spark):
    rng = random.Random(7)
    seqs = rng.sample(range(10**12), 5000)
    df = spark.createDataFrame([(s, s % 3) for s in seqs], "seq long, pos int")
    want = {s: i + 101 for i, s in enumerate(sorted(seqs))}
    for parts in (1, 3, 16):
        got = sequence.assign_ids(df.repartition(parts), ["seq", "pos"], 100, partitions=parts + 1)
        assert {r.seq: r.id for r in got.collect()} == want


def test_assign_ids_empty(spark):
    df = spark.createDataFrame([], "seq long, pos int")
    assert sequence.assign_ids(df, ["seq", "pos"], 5).count() == 0


def _brute_last(events, queries):
    out = {}
    for k, s, q in queries:
        best = None
        for ek, es, v in events:
            if ek == k and es < s and (best is None or es > best[0]):
                best = (es, v)
        out[q] = best[1] if best else None
    return out


def test_requests_of_a_busy_id_are_spread(spark):
    # Half of all requests name id 7.
    rows = [(k, 7 if k % 2 else k) for k in range(4000)]
    requests = spark.createDataFrame(rows, "seq long, id long")
    born = requests.select("id").distinct().withColumn("born", F.lit(100))
    dealt = spread(requests.join(born, "id"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # these few rows would be put together again
    try:
        parts = collections.Counter(r.part for r in dealt.where("id = 7").select(F.spark_partition_id().alias("part")).collect())
    finally:
        spark.conf.set(coalesce, before)
    assert len(parts) > 1 and max(parts.values()) < 1500
    died = {r.id: r.died for r in lifetimes(born, requests.limit(0), requests)[0].collect()}
    assert died == {i: min((s for s, k in rows if k == i and s > 100), default=None) for _, i in rows}


def test_rows_without_a_partner_are_told_apart(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id") * 10**12).alias("id"), F.lit("x").alias("name"))
    keys = rows.where("id % 7000000000000 = 0 and id < 9000000000000000").select("id").union(spark.range(3))
    marked = matching.may_match(rows, keys, "id")
    partners = marked.join(keys, "id", "left_semi")
    assert partners.where("not _may").count() == 0
    assert marked.where("_may").count() - partners.count() < 5_000
    found = matching.matching(rows, keys, "id")
    assert found.columns == rows.columns
    assert sorted(r.id for r in found.collect()) == [i * 7 * 10**12 for i in range(1, 1286)]
    assert matching.matching(rows, keys.limit(0), "id").count() == 0
