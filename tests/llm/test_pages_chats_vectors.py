"""Web pages, chats and embeddings, on small inputs made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import zstandard

from ledgerflow.llm import chat_format, embedding_dedup, page_text, warc


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/1", "<p>x</p>"), (2, "http://a/2\r\n", "<p>x</p>"), (3, None, None), (4, "http://a/4", ""), (5, "u", "é" * 90000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(table, str(tmp_path / "all"))
    found = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "all")).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_digest == warc.base32_sha1(payload) and found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload is None or bytes(found[page_id].payload) == payload
    warc.write_archive(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_records_that_hold_separators_are_compressed():
    # Bytes made up for the test: they don't compress, so separators would stay as they are.
    noise = np.random.default_rng(4).integers(0, 256, 3000, np.uint8).tobytes()
    record = noise[:1000] + warc._SEPARATOR + noise[1000:] + warc._SEPARATOR * 2
    dictionary = zstandard.ZstdCompressionDict(noise[:100] * 20)
    frame = warc.compress_record(record, dictionary)
    assert warc._SEPARATOR not in frame
    assert zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame) == record


def test_chat_round_trip(spark):
    imitation = r"\### Assistant: </turn> ok"
    turns = [(1, 1, "assistant", imitation), (1, 0, "user", "####\\"), (2, 0, "assistant", None), (2, 1, None, "x"), (3, 0, "a: b", "</turn>\n")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = chat_format.format_chats(table)
    assert [chat_format.unescape(r.text) for r in segments.where("loss and conv_id = 1").collect()] == [imitation]
    rows = {r.conv_id: r for r in chat_format.read_back(segments).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1].turns_sha256 == digest(f"user\n####\\\nassistant\n{imitation}\n") and rows[1].in_order
    assert rows[1].loss_sha256 == digest(imitation) and rows[1].loss_chars == len(imitation)
    assert rows[2].turns_sha256 == digest("assistant\n\n\nx\n") and not rows[2].in_order
    assert rows[3].turns_sha256 == digest("a: b\n</turn>\n\n")
    assert chat_format.read_back(chat_format.format_chats(table.limit(0))).count() == 0


PAGE = (
    "<html><head><title>t</title></head><body><nav><a href='/x>y'>Menu {k}</a></nav><div class='cookie-notice'>We use cookies</div>"
    "<article><h1>Title {k}</h1><p>One &amp; two\n  {k}<p><b>Three<ul><li>a<li>b</ul><script>if (a<b) '</p>'</script>"
    "<div class=comments>Nice {k}!</div></article><footer>Foot {k}</footer>"
)


def test_page_text(spark):
    pages = [(k, "http://host/%d" % k, PAGE.replace("{k}", str(k))) for k in range(4)]
    pages += [(10, None, PAGE.replace("{k}", "x")), (11, "http://host/e", None), (12, "http://b/", "plain < text"), (13, "http://c/", "<script>x")]
    found = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    # The last three blocks are the same on every page of the host, so there they are template.
    assert [found[k].text for k in range(4)] == [f"Title {k}\nOne & two {k}" for k in range(4)]
    assert found[10].text == "Title x\nOne & two x\nThree\na\nb"
    assert [found[k].text for k in (11, 12, 13)] == ["", "plain < text", ""]


def words(kind: str, page: int, count: int) -> str:
    """Text made up for one slot of one page."""
    return " ".join(f"{kind}{page}x{k}" for k in range(count))


# Made-up hosts: how a page looks, and the kinds of words that are its article's.
LAYOUTS = {
    "parts": ("<body><div class=part>{a}</div><div class=part>{b}</div><div class=part>{c}</div>", "abc"),
    "heading": ("<body><div class=title><h1>{a}</h1></div><div class=text><p>{b}</p></div>", "ab"),
    "policy": ("<body><article><p>{a}</p><div class=social-policy>{b}</div></article><div class='share-buttons'>{c}</div>", "ab"),
    "notice": ("<body><article><p>{a}</p><p>All rights reserved.</p><p>{b}</p></article>", "ab"),
    "deep": ("<body>" + "<div>" * 5000 + "{a}", "a"),
    "site name": ("<body><h1>The Example</h1><article><h2>{a}</h2><p>{b}</p><article class=comment-body>{c}</article></article>", "ab"),
}


def test_wrappers_drop_what_stays_and_keep_what_varies(spark):
    rows, expected = [], {}
    for layout, (html, kinds) in LAYOUTS.items():
        for page in range(5):
            slots = {kind: words(kind, page, 15) for kind in "abc"}
            expected[len(rows)] = "\n".join(slots[kind] for kind in kinds)
            rows.append((len(rows), f"http://{layout.replace(' ', '-')}/{page}", html.format(**slots)))
    # Copies of one article with small edits are no template: their common text stays.
    common = words("common", 0, 40)
    for page in range(5):
        expected[len(rows)] = f"{common}\nedit {page}"
        rows.append((len(rows), f"http://copies/{page}", f"<article><p>{common}</p><p>edit {page}</p></article>"))
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == expected


def test_alignment_keeps_the_order_of_siblings():
    a, b = (page_text.Tree(f"<body>{html}") for html in ("<h2>x</h2><table>y</table><ul><li>z</ul>", "<table>y</table><ul><li>z</ul><h2>x</h2>"))
    matched = page_text.matched_places(a, b)
    assert {t for place in matched for t in a.texts.get(place, ())} == {"y", "z"}


@pytest.mark.parametrize("size", [50, 64, 768])
def test_inner_products_are_estimated_without_bias(size):
    rng = np.random.default_rng(5)
    for cosine in (0.5, 0.98):
        x = rng.standard_normal((4000, size))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        side = rng.standard_normal(x.shape)
        side -= (side * x).sum(axis=1, keepdims=True) * x
        y = cosine * x + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
        found, bound = embedding_dedup.estimate(*(embedding_dedup.encode(v.tolist())[:2] for v in (x, y)), size, cosine)
        assert abs(found.mean() - cosine) < 0.003
        assert (np.abs(found - cosine) <= bound).all() and bound.mean() < 8 * found.std()


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 64))
    vectors = [(c + rng.standard_normal(64) * spread).tolist() for c in centres for spread in (0, 0.05, 0.1, 0.15, 0.2, 0)]
    rows = [(k, v, k % 12 // 6) for k, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [0.0] * 64, 0), (1002, [float("nan")] * 64, 0), (1003, [None] * 64, 0), (1004, [], 0), (1005, vectors[0], None), (1006, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.embedding_duplicates(table).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(x)]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.minimum(component, np.where(near, component, len(x)).min(axis=1))
    for k in range(len(x)):
        assert (found[k].n_links, found[k].component_id) == (near[k].sum(), component[k])
    assert all(found[k].n_links == 0 and found[k].kept for k in range(1000, 1007))
