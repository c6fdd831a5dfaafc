"""Document operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, containment, katz_model, language_id, near_dedup, repeats

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
DOCS = "doc_id long, text string, lang string, n_tokens int, score string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def documents(spark, texts):
    """Rows with further columns whose names clash with the operators' results."""
    return spark.createDataFrame([(k, t, "xx", 1, "s") for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "\n\n\t ", "a", "a" * 3000, "\x1c\x85 　 é日本語 'll  x", "\\### </turn>", "tie", "tie"]


def test_bpe_equals_tiktoken_and_decodes(spark):
    texts = [*ODD, " ".join(words(1, 5000)), "I'll  say: 12345 !!\r\n  ok "]
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in byte_bpe.encode_documents(documents(spark, texts), RANKS).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        assert rows[k].ids == encoding.encode_ordinary(text or "")
        assert rows[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def similarity(a: str, b: str) -> float:
    bags = [collections.Counter(zip(*(t.split()[k:] for k in range(5)))) for t in (a, b)]
    return (bags[0] & bags[1]).total() / max(1, (bags[0] | bags[1]).total())


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD)
    for seed in range(12):
        base = words(seed, 200)
        for changes in (0, 1, 2, 30, 0):
            copy = list(base)
            for k in range(changes):
                copy[k * 6] = f"other{seed}"
            texts.append(" ".join(copy))
    texts.append(" ".join(words(99, 40) * 30))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(documents(spark, texts)).collect()}
    label = list(range(len(texts)))
    for b, text in enumerate(texts):
        for a in range(b):
            if (texts[a] or "") == (text or "") or similarity(texts[a] or "", text or "") >= 0.8:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    assert found == dict(enumerate(label))


def test_copies_link_through_their_original(spark):
    """Edited copies differ too much from each other; only the original in their midst joins them."""
    base, rng = words(7, 200), random.Random(5)
    texts = []
    for k in range(60):
        copy = list(base)
        for at in rng.sample(range(10, 190, 10), 3 if k != 30 else 0):
            copy[at] = f"edit{k}x{at}"
        texts.append(" ".join(copy))
    assert similarity(texts[0], texts[1]) < 0.8 <= similarity(texts[0], texts[30])
    found = near_dedup.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.class_id for r in found} == {0}


def test_similar_pages_of_one_template_link(spark):
    """All pages are nearly similar enough to link; only those that share a little more may, and all of them must."""
    template, texts = words(11, 300), []
    for k in range(300):
        texts.append(" ".join([*template, *words(1000 + k // 2, 13), *words(5000 + k, 35)]))
    assert similarity(texts[0], texts[1]) >= 0.8 > similarity(texts[0], texts[2]) > 0.7
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {k: k // 2 * 2 for k in range(300)}


def test_bag_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    shingle = rng.integers(0, 2**62, 300, np.uint64)
    a, b = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    truth, agreed = np.minimum(a, b).sum() / np.maximum(a, b).sum(), []
    for salt in range(40):
        moved = shingle + np.uint64(salt)
        row = np.repeat([0, 1], 300)
        signature = near_dedup.bag_minhash(row, np.tile(moved, 2), np.concatenate((a, b)), 2)
        agreed.append((signature[0] == signature[1]).mean())
    assert abs(np.mean(agreed) - truth) < 0.04


def test_contained_items(spark):
    item, altered = words(1, 30), words(2, 60)
    changed = altered[:59] + ["changed"]
    texts = [*ODD, " ".join(words(3, 900) + item + words(4, 900)), " ".join(item).upper() + ".", " ".join(item[:10]), " ".join(words(5, 80) + changed)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(altered)), (9, None), (10, "")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.containment for r in containment.find_contained_items(docs, items).collect()}
    n = len(ODD)
    assert set(found) == {(n, 7), (n + 1, 7), (n + 3, 8)}
    assert found[n, 7] == 1 and found[n + 3, 8] == pytest.approx(55 / 56)
    kept = containment.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 3
    assert containment.find_contained_items(docs, items.limit(0)).count() == 0


def test_contained_items_match_brute_force_whatever_their_length(spark, monkeypatch):
    monkeypatch.setattr(containment, "BLOCK_ITEMS", 12)  # several blocks
    rng = random.Random(3)
    texts = [[rng.choice("abcdef") for _ in range(rng.randrange(0, 40))] for _ in range(60)]
    items = [[rng.choice("abcdef") for _ in range(1 + k % 9)] for k in range(30)]
    contains = lambda text, item: any(text[k : k + len(item)] == item for k in range(len(text) - len(item) + 1))

    def share(text: list[str], item: list[str]) -> float:
        if len(item) < 5:
            return float(contains(text, item))
        wanted = {tuple(item[k : k + 5]) for k in range(len(item) - 4)}
        return sum(contains(text, list(s)) for s in wanted) / len(wanted)

    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if share(text, item) >= 0.8}
    docs = documents(spark, [" ".join(t) for t in texts])
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in containment.find_contained_items(docs, table).collect()} == expected
    assert {r.doc_id for r in containment.drop_contaminated(docs, table).collect()} == set(range(60)) - {d for d, _ in expected}


@pytest.mark.parametrize("length", [24, 40])
def test_repeats_match_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "PASSAGES_PER_ARRAY", 3)  # so that common anchors are dealt to several arrays
    shared = " ".join(words(1, 12))
    texts = [*ODD, "abc" * 50, "é" * 100, shared]
    texts += [" ".join(words(k, 9)) + f" {k % 3} " + shared + " ".join(words(-k, 9)) for k in range(2, 30)]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), length).collect()}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for start in range(len(d) - length + 1):
            if seen[d[start : start + length]] > 1:
                gone[start : start + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert (rows[k].n_removed, rows[k].n_spans) == (sum(gone), spans)
        assert rows[k].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert rows[k].others.lang == "xx"


def test_repeats_of_many_short_words(spark):
    """51 shared words go although they are far below the length in bytes; 50 stay."""
    shared = [w[:3] for w in words(1, 51)]
    own = [" ".join(words(k, 70)) for k in range(2, 8)]
    texts = [*ODD[:5], *(f"{o} {' '.join(shared)} {o[::-1]}" for o in own[:2]), own[2] + "\u00a0" + "\n ".join(shared), own[3]]
    texts += [f"{own[4]} {' '.join(words(9, 50))} end", f"{own[5]} {' '.join(words(9, 50))}"]
    assert len(" ".join(shared).encode()) < repeats.LENGTH and len(" ".join(words(9, 50))) < repeats.LENGTH
    rows = {r.doc_id: r.text for r in repeats.remove_repeats(documents(spark, texts), words=51).collect()}
    n = len(ODD[:5])
    assert [rows[n + k] for k in range(3)] == [f"{own[0]}  {own[0][::-1]}", f"{own[1]}  {own[1][::-1]}", own[2] + "\u00a0"]
    assert all(rows[k] == (texts[k] or "") for k in (*range(n), *range(n + 3, len(texts))))


def test_repeated_words_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PASSAGES_PER_ARRAY", 3)
    shared = " ".join(words(1, 40))
    texts = [*ODD, "tick " * 90, shared]
    texts += [" ".join(words(k, 9)) + f" {k % 3} " + shared[k:] + " " + " ".join(words(-k, 9)) for k in range(2, 60)]
    split = [(t or "").split() for t in texts]
    seen = collections.Counter(tuple(w[k : k + 20]) for w in split for k in range(len(w) - 19))
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), 10_000, 20).collect()}
    for k, own in enumerate(split):
        gone = [False] * len(own)
        for start in range(len(own) - 19):
            if seen[tuple(own[start : start + 20])] > 1:
                gone[start : start + 20] = [True] * 20
        assert rows[k].text.split() == [w for w, g in zip(own, gone, strict=True) if not g]


def test_passages_that_share_only_an_anchor_are_not_sorted(spark, monkeypatch):
    """A common phrase, far shorter than the length, is an anchor of many texts; their bytes are not compared."""
    asked, take = [], repeats.take_pieces
    monkeypatch.setattr(repeats, "take_pieces", lambda packed, wanted, *sizes: asked.append(wanted.count()) or take(packed, wanted, *sizes))
    phrase = " ".join(words(1, 6))[:34]
    texts = [" ".join([*words(k, 12), phrase, *words(k + 100, 12)]) for k in range(2, 60)]
    rows = repeats.remove_repeats(documents(spark, texts), 60).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts)) and sum(asked) == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ver", "ung"], "cc": ["eau", "oi", "qué"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(40))
    rows = [(k, text(lang), lang) for k, lang in enumerate(list(syllables) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 60"))
    found = language_id.identify_languages(docs.where("doc_id >= 60"), model)
    assert found.where("lang = lang_pred and score between 0 and 1").count() == 60
    odd = language_id.identify_languages(documents(spark, [None, "", "123 !?", "€"]), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert language_id.learn_languages(docs.withColumn("lang", F.lit(None).cast("string"))) is None


def test_katz_model_is_normalised(spark):
    texts = [" ".join(random.Random(k).choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(12)) for k in range(60)]
    model = katz_model.fit(documents(spark, texts))
    gains = dict(zip(model.pairs.tolist(), model.gains.tolist(), strict=True))
    unigram = np.log10(np.append(model.word_counts, 0) + katz_model.ADDED) - np.log10(model.mass)
    words_and_unknown = np.append(model.words, 0)
    assert len(model.words) == 7
    for history, backoff in zip(model.words, model.backoff, strict=True):
        pairs = katz_model.pair_keys(np.full(8, history), words_and_unknown)
        total = sum(10 ** (backoff + p + gains.get(pair, 0.0)) for p, pair in zip(unigram, pairs.tolist(), strict=True))
        assert total == pytest.approx(1)


def test_katz_lookups_equal_held_counts(spark, monkeypatch):
    train = documents(spark, [" ".join(words(k % 7, 50)) for k in range(40)])
    scored = documents(spark, [*ODD, " ".join(words(3, 50)), " ".join(words(50, 30))])
    every = {r.doc_id: r for r in katz_model.score_documents(scored, katz_model.fit(train)).collect()}
    monkeypatch.setattr(katz_model, "FREQUENT", 5)
    monkeypatch.setattr(katz_model, "COMMON", 5)
    few = katz_model.score_documents(scored, katz_model.fit(train)).collect()
    assert len(few) == len(every) == len(ODD) + 2
    for r in few:
        assert (r.n_tokens, r.n_known) == (every[r.doc_id].n_tokens, every[r.doc_id].n_known)
        assert r.base_score == pytest.approx(every[r.doc_id].base_score) and math.isfinite(r.score)
        assert r.score == pytest.approx(every[r.doc_id].score)
    assert every[len(ODD)].score > every[len(ODD)].base_score


def test_katz_tells_the_order_of_rare_words(spark):
    """Words beyond the most frequent 20,000 have successors of their own."""
    common = [" ".join(f"w{k}" for k in range(20000))] * 3
    model = katz_model.fit(documents(spark, [*common, "rare1 rare2 rare3 rare4"]))
    seen, mixed = sorted(katz_model.score_documents(documents(spark, ["rare1 rare2 rare3 rare4", "rare1 rare3 rare2 rare4"]), model).collect())
    assert seen.base_score == pytest.approx(mixed.base_score)
    assert seen.score > mixed.score + 1
