"""Conversation repair, prefix tries and vector search against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from ledgerflow.llm import pivot_search, prefix_trie, turn_repair

TURNS = "conv_id long, turn long, role string, text string, score double"


def made_up_turns(seed: int, conversations: int) -> list[tuple]:
    """Conversations of random roles and texts, among them nulls, repeats and texts cut off."""
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Yes.", "No!", "why", "a. ", " \n", "", None, "Hm?\n", "x. "]
    rows = []
    for conv in range(conversations):
        for _ in range(rng.randrange(1, 10)):
            rows.append((conv, rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts) or rng.choice(texts), 1.0))
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    """(turn, role, text) in order, as the operators define it."""
    first = lambda v: (v is not None, v or 0)
    found: dict[int, list[tuple]] = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], first(r[1]), r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((turn, role or "", text or ""))
    return found


def cheapest(turns: list[tuple], faults: list[str]) -> tuple[int, str]:
    """Cost and initials of the best repair, by relaxing every state until nothing changes."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    behind = None
    for k in range(len(turns), -1, -1):
        best = {s: (0, "") if behind is None and s in ("", "a") else (10**9, "") for s in due}
        for _ in range(8):
            for s in due:
                options = [best[s], (best[due[s]][0] + 5, "I" + best[due[s]][1])]
                if behind:
                    options.append((behind[s][0] + 2, "D" + behind[s][1]))
                    if faults[k] not in ("blank", "duplicate"):
                        extra = 5 if faults[k] else 0
                        options.append((behind[due[s]][0] + 1 + extra, "R" + behind[due[s]][1]))
                        role = turns[k][1][:1]
                        if role == due[s] or (role == "s" and not s):
                            options.append((behind[role][0] + extra, "K" + behind[role][1]))
                best[s] = min(options)
        behind = best
    return behind[""]


def faults_of(turns: list[tuple]) -> list[str]:
    found, said = [], set()
    for _, role, text in turns:
        kept = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not kept else "duplicate" if (role, text) in said else "" if kept[-1] in ".!?" else "truncated")
        said.add((role, text))
    return found


def test_repair_is_the_cheapest(spark):
    rows = made_up_turns(1, 400)
    steps = turn_repair.repair(spark.createDataFrame(rows, TURNS))
    edits: dict[int, list] = {}
    for r in steps.collect():
        edits.setdefault(r.conv_id, []).append(r)
    report = {r.conv_id: r for r in turn_repair.repair_report(steps).collect()}
    expected = by_conversation(rows)
    assert edits.keys() == report.keys() == expected.keys()
    for conv, turns in expected.items():
        faults = faults_of(turns)
        assert (report[conv].cost, report[conv].audit) == cheapest(turns, faults)
        written = [(r.role, r.text) for r in edits[conv] if r.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in written))
        assert report[conv].repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in written).encode()).hexdigest()
        numbers = {t for t, _, _ in turns if t is not None}
        assert report[conv].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [report[conv][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert report[conv].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repair_of_long_and_absent_conversations(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"{k}.", 1.0) for k in range(30_000)]
    table = spark.createDataFrame(rows, TURNS)
    report = turn_repair.repair_report(turn_repair.repair(table)).first()
    assert report.cost == 0 and report.audit == "K" * len(rows)
    assert turn_repair.repair_report(turn_repair.repair(table.limit(0))).count() == 0


def test_trie_matches_all_prefixes(spark):
    # Few different texts, so that many conversations start alike; 99 has no turns.
    rng = random.Random(3)
    rows = [(c, k, ("user", "assistant")[k % 2], rng.choice(["a", "a", "a", "bé", None]), 1.0) for c in range(300) for k in range(c % 14)]
    ids = [(c,) for c in range(300)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame(ids, "conv_id long")).collect()
    paths = {c: tuple(t[1:] for t in turns) for c, turns in by_conversation(rows).items()}
    paths |= {c: () for (c,) in ids if c not in paths}
    members: dict[tuple, list[int]] = {}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children: dict[tuple, int] = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    expected = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = hashlib.sha256(",".join(str(c) for c in convs if paths[c] == node).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        expected.add((convs[0], len(node), parent, len(convs), children.get(node, 0), sum(n not in children for n in below), saved, ends))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    root = prefix_trie.prefix_trie(none, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]


def test_search_finds_true_neighbours(spark):
    rng = np.random.default_rng(5)
    # Clusters of unequal lengths, with many copies of one vector.
    vectors = [(c + rng.standard_normal(16) / 3) * rng.uniform(0.5, 2) for c in rng.standard_normal((40, 16)) for _ in range(40)]
    vectors += [vectors[0]] * 200
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(10_000 + 20 * k, v, None) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found: dict[int, list] = {}
    for r in pivot_search.nearest_neighbours(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    x, hits = np.array(vectors), 0
    assert sorted(found) == list(range(0, len(x), 20))
    for query, answers in found.items():
        scores = x @ x[query]
        scores[query] = -np.inf
        true = np.lexsort((np.arange(len(x)), -scores.round(9)))[:20]
        assert [r["rank"] for r in answers] == list(range(1, 21))
        assert np.allclose([r.score for r in answers], scores[[r.vec_id for r in answers]])
        assert [(-r.score, r.vec_id) for r in answers] == sorted((-r.score, r.vec_id) for r in answers)
        hits += len({r.vec_id for r in answers} & set(true.tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_search_of_few_vectors_returns_all(spark):
    table = spark.createDataFrame([(20 * k, [float(k), 1.0][: 1 + k % 2]) for k in range(1, 6)], "vec_id long, embedding array<double>")
    found = pivot_search.nearest_neighbours(table, "vec_id % 20 = 0").collect()
    assert len(found) == 5 * 4 and {r.score for r in found if r.query_id == 20} == {2.0, 4.0, 5 + 1.0, 3 + 1.0}
    assert pivot_search.nearest_neighbours(table.limit(0), "vec_id % 20 = 0").count() == 0
