"""Corpus operators against brute force and round trips, on small rows made up for the tests, odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lodgeline.llm import decontaminate, licenses, mixing, pagetext, passages, quality, repeats, simhash, tokenfiles, urls
from lodgeline.llm.common import dealt_pairs
from lodgeline.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, quality int, mix_cut int"
ITEM = "Which river runs past the old mill near the harbour town? It is the river Alder, which rises in the northern hills and ends in the lake."


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) + rng.choice(["", "", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    copy, near = prose(1, 200), prose(2, 400)
    texts = [None, "", " \n\t", "one", copy, copy, near, near.replace(near.split()[200], "changed", 1), prose(3, 90) + " " + ITEM + " " + prose(4, 70),
             "Released under the MIT License. mit LICENSE; GNU General Public License", prose(5, 30) + "\n" + near[300:900] + "\n" + prose(6, 40), "ha " * 3000, "<|endoftext|> é  漢字 it's x"]
    found = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 1, 2) for i, t in enumerate(texts)]
    return [*found, found[4], (None, prose(7, 60), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(rows) -> list:
    return sorted(rows, key=str)


def test_components(spark):
    edges = [(9, 8), (8, 7), (7, 6), (6, 1), (20, 21), (22, 21), (5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x int, y int")).collect()}
    assert got == {1: 1, 6: 1, 7: 1, 8: 1, 9: 1, 20: 20, 21: 20, 22: 20}


def test_near_duplicates_match_all_pairs(spark, docs, rows, none):
    prints = [simhash.fingerprint(r[1], 4) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = by_text((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    assert by_text(tuple(r) for r in simhash.near_duplicates(docs, words_per_shingle=4).collect()) == want
    kept = simhash.drop_near_duplicates(docs, words_per_shingle=4)
    assert kept.columns == docs.columns
    assert by_text(r.doc_id for r in kept.collect()) == by_text(w[0] for w in want if w[0] is None or w[0] == w[2])
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_close_fingerprints_are_all_linked(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(63) for _ in range(40)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for c in centres for _ in range(12)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "p bigint"), 4)
    got = {r.node: r.component for r in connected_components(links).collect()}
    for a in prints:
        for b in prints:
            if a != b and (a ^ b).bit_count() <= 4:
                assert got[a] == got[b]


def test_quality(docs, rows, none):
    got = quality.judge(docs, name="quality")
    assert got.columns == [*docs.columns, "quality_"]
    for row in got.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        q = row.quality_
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert q.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (q.kept and q.base_failed)
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(none).count() == 0


def test_quality_thresholds_follow_the_source(spark):
    clean = [(i, prose(100 + i, 80), "en", "clean", 1, 1) for i in range(30)]
    marked = [(100 + i, " ".join(f"{w} |" for w in prose(200 + i, 80).split()), "en", "tables", 1, 1) for i in range(30)]
    stray = (999, marked[0][1], "en", "clean", 1, 1)
    got = quality.judge(spark.createDataFrame([*clean, *marked, stray], SCHEMA), name="q", least_group=20)
    assert {r.doc_id for r in got.where("NOT q.kept").collect()} == {999, *(r[0] for r in marked)}


def test_quality_rejects_a_bad_part_of_every_source(spark):
    clean = [(i, prose(100 + i, 80), "en", f"s{i % 2}", 1, 1) for i in range(60)]
    marked = [(100 + i, " ".join(f"{w} |" for w in prose(200 + i, 80).split()), "en", f"s{i % 2}", 1, 1) for i in range(40)]
    got = quality.judge(spark.createDataFrame([*clean, *marked], SCHEMA), name="q", least_group=20)
    assert {r.doc_id for r in got.where("NOT q.kept").collect()} == {r[0] for r in marked}


def test_benchmark_items_are_found(spark, docs, rows, none):
    items = spark.createDataFrame([(1, ITEM), (2, prose(50, 150)), (3, None), (4, "")], "item_id int, text string")
    assert [(r.doc_id, r.item_id, r.overlap) for r in decontaminate.benchmark_leaks(docs, items).collect()] == [(8, 1, 1.0)]
    kept = decontaminate.drop_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 1
    assert decontaminate.benchmark_leaks(none, items).count() == decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_within_text():
    index = decontaminate.Index([(1, "river Alder floods"), (2, prose(50, 150))])
    found = index.search([f"{prose(1, 40)} river Alder floods {prose(2, 40)}", f"{prose(1, 40)} floods Alder river {prose(2, 40)}", "river Alder floods"])
    assert [[row[0] for row in rows] for rows in found] == [[1], [], [1]]


def test_mix_reaches_targets(spark, docs, none):
    sizes = {"a": 5000, "b": 3000, "c": 100, None: 900}
    many = [(i, prose(i, 10), "en", source, 1, 1) for source, n in sizes.items() for i in range(n // 10)]
    got = mixing.mix_report(spark.createDataFrame(many, SCHEMA), (5.0, 2.0, 1.0)).toPandas()
    # weights a 5, b 2, c 1, none 5; c and none stop at three times their size
    total, c, rest = 9000, 300, 2700
    want = {5000: (total - c - rest) * 5 / 7, 3000: (total - c - rest) * 2 / 7, 100: c, 900: rest}
    for size, rows in got.groupby("source_size"):
        assert rows["target"].iloc[0] == pytest.approx(want[size]) and rows["taken"].sum() == pytest.approx(want[size], abs=20)
    assert (got["taken"] <= 3 * got["size"]).all()
    report = mixing.mix_report(docs, (1.0,)).collect()
    mixed = Counter(r.doc_id for r in mixing.mix(docs, (1.0,)).collect())
    assert all(mixed[r.doc_id] * r["size"] >= r.taken for r in report)
    assert mixing.mix(none, (1.0,)).count() == mixing.mix_report(none, (1.0,)).count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(0)
    for n, most in ((0, 0), (1, 0), (5, 0), (1000, 300), (1000, 10**6), (700, 10**12)):
        values = np.sort(rng.integers(0, most + 1, n))
        packed, rest = tokenfiles.EliasFano.from_bytes(tokenfiles.EliasFano.of(values).to_bytes() + b"rest")
        assert rest == b"rest" and packed.values().tolist() == [packed.select(i) for i in range(n)] == values.tolist()


def test_token_files_round_trip(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    got = sorted(tokenfiles.read_tokens(tokenfiles.write_tokens(docs, path, 2)).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for row, want in zip(got, ordered, strict=True):
        ids = tokenizer.encode(want[1] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (want[0], at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert tokenfiles.read_tokens(tokenfiles.write_tokens(none, path, 2)).count() == 0


def test_licenses(docs, rows, none):
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == len(set(rows))
    row = next(r for r in got if r.doc_id == 9)
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == (11, 3, 3, 8, "gpl,mit", "gpl,mit")
    notice = next(iter(licenses.NOTICES)).replace("free of charge", "free of any charge")
    edited = docs.sparkSession.createDataFrame([(1, f"{prose(1, 9)} {notice}")], "doc_id int, text string")
    assert [(r.base_labels, r.labels) for r in licenses.scan_licenses(edited).collect()] == [("", "mit")]
    assert licenses.scan_licenses(none).count() == 0


def test_every_notice_is_found_by_itself(spark):
    long = {prose(1, 300): "long"}
    texts = {**licenses.NOTICES, "Licensed under CC BY-NC 4.0.": "cc-by-nc", **long}
    rows = [(i, f"{prose(50 + i, 20)} {text} {prose(90 + i, 20)}") for i, text in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string"), notices=licenses.NOTICES | long).collect()
    for (text, label), row in zip(texts.items(), sorted(got), strict=True):
        assert label in row.labels.split(","), text
        assert row.labels == label or not text.startswith(("CC", "Commons", "Licensed under CC")), text


def test_urls(spark):
    known = {"http://WWW.Example.net/en/x?y": ("example.net/en/", "allow"), "http://a.net/": ("net/", "block"), "http://b.org/fr/": ("org/fr/", "allow"),
             "https://best-casino.org/a#b": (None, "block"), "http://plain.org": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    known |= {f"http://h{i}{'-ads' * (i % 3 == 0)}.com/": (None, "allow" if i % 3 else "block") for i in range(600)}
    pages = spark.createDataFrame(list(enumerate(known)), "page_id int, url string")
    got = urls.judge_urls(pages, {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(known.values()))
    assert urls.judge_urls(pages.limit(0), {}).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="content"><h1>A  title</h1><p><b>First &amp; foremost, some<br>text.<p>Second, with a <a href=/x>link</a>.</p><div class="ad">Buy</div></div>
      <aside>More</aside><div id="comments"><p>Nice, really, very nice, indeed.</p></div><footer>&copy; x</footer></body></html>"""
    assert pagetext.main_text(page) == "A title\n\nFirst & foremost, some text.\n\nSecond, with a link."
    assert pagetext.main_text(None) == pagetext.main_text("") == pagetext.main_text("<nav>x</nav>") == ""


def test_headline_and_lead_outside_the_body_are_kept():
    body = "".join(f"<p>{prose(i, 60)}</p>" for i in range(5))
    for around in ("article", "div"):
        text = pagetext.main_text(f"<body><{around}><h1>A title</h1><p>The lead.</p><div>{body}</div></{around}><p><a href=/>More</a></p></body>")
        assert text.split("\n\n") == ["A title", "The lead.", *(" ".join(prose(i, 60).split()) for i in range(5))]


def test_marked_frame_around_the_article_is_read():
    body = "<p>First, some text.</p><p>Second, more text.</p>"
    comments = f"<div id=comments><article><p>{prose(1, 90)}</p></article></div>"
    for name in ("page has-sidebar", "no-sidebar", "page-with-sidebar", "sidebar layout"):
        for inner in (f"<article>{body}</article>", body):
            assert pagetext.main_text(f'<body><div class="{name}">{inner}</div></body>') == "First, some text.\n\nSecond, more text."
    assert pagetext.main_text(f"<body><article>{body}</article>{comments}</body>") == "First, some text.\n\nSecond, more text."


def test_repeated_bytes_match_brute_force(docs, rows, none):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    often = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    want = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if often[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        want.append((doc_id, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(t, gone) if not g)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.drop_repeats(docs).collect()]
    assert by_text(got) == by_text(want) and repeats.drop_repeats(none).count() == 0


def test_pasted_passage_is_found(spark, none):
    passage = " ".join(prose(s, 13).replace(".", "") + "." for s in range(300, 305))
    texts = [f"{prose(10 * i, 80)} {passage} {prose(10 * i + 1, 50)}" if i < 3 else prose(10 * i, 150) for i in range(8)] + [None, ""]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1, 2} and len({r.component_id for r in got}) == 1
    assert passages.repeated_passages(none).count() == 0


def test_paragraphs_end_with_lines_and_sentences():
    text = "\n one two three four five six seven. Eight nine ten eleven twelve thirteen\r\n\n\tfourteen\x0bfifteen\x0csixteen seventeen eighteen nineteen? "
    starts, sizes, shingles = passages.paragraphs(text)
    assert (starts.tolist(), sizes.tolist(), len(shingles)) == ([0, 7, 13], [7, 6, 6], 15)
    assert [len(part) for part in passages.paragraphs(" \n.\n ")] == [0, 0, 0]


def test_passage_from_within_sentences_is_found(spark):
    plain = lambda seed, n: prose(seed, n).replace(".", "")
    broken = f"{plain(1001, 8)}. {plain(1002, 25)}. {plain(1003, 18)}"
    texts = [f"{plain(10 * i, 70 + i)} {p} {plain(10 * i + 1, 60)}" for i, p in enumerate([broken] * 3 + [plain(1005 + 10 * (i // 3), 51) for i in range(60)])]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(63))
    assert len({r.component_id for r in got if r.doc_id < 3}) == 1


def test_passage_in_short_lines_is_found(spark):
    verse = "\n".join(" ".join(prose(400 + i, 5).replace(".", "").split()) for i in range(9))
    texts = [f"{prose(10 * i, 80)}\n{'so ' * i}\n{verse}\n{prose(10 * i + 1, 50)}" for i in range(3)]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.first_word) for r in got} == {(i, 80 + i) for i in range(3)} and min(r.n_words for r in got) >= 40


def test_paragraphs_of_one_key_are_linked_if_similar():
    def shingles(*numbers):
        return np.array(numbers, "<u4").tobytes()

    base = range(1, 11)
    rows = [(1, 10, shingles(*base)), (1, 11, shingles(*base, 11, 12)), (1, 12, shingles(*base, 11, 12, 13)), (2, 13, shingles(*base))]
    assert list(passages._links(iter(rows))) == [(11, 10), (12, 11)]


def test_every_pair_of_a_large_key_is_dealt_to_a_task(spark):
    keyed = spark.createDataFrame([(1, i) for i in range(23)] + [(2, 5), (3, 1), (3, 2)], "key bigint, item bigint")
    together = {}
    for row in dealt_pairs(keyed, 5).collect():
        together.setdefault(row.key, set()).add(row.item)
    assert all(any({a, b} <= items for items in together.values()) for a in range(23) for b in range(a))
    assert max(map(len, together.values())) < 23


PARAGRAPH = "<p>A paragraph of some length, with commas, and enough words to count.</p>"


@pytest.mark.parametrize("html, paragraphs", [
    (f"<![foo]>{PARAGRAPH}", 1), (f"<![ x]>{PARAGRAPH}<![", 1), (f"<form><article>{PARAGRAPH * 3}</article></form>", 3), (f"<form><div>{PARAGRAPH * 3}</div></form>", 3),
    (f"<form><p>Search this site, now</p></form><div>{PARAGRAPH * 6}</div>", 6), (f"<article>{PARAGRAPH}<form>{PARAGRAPH}</form></article>", 1), ("<div>" * 8000 + PARAGRAPH, 1)])
def test_pages_with_odd_markup(html, paragraphs):
    assert pagetext.main_text(html).count("A paragraph of some length") == paragraphs
    assert "Search" not in pagetext.main_text(html)


def test_words_are_remembered_over_generations(monkeypatch):
    monkeypatch.setattr(tokenfiles, "REMEMBERED", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, texts = tokenfiles.Encoder(path, 2, "<u2"), [prose(i, 20) + " the same few words, again" for i in range(30)]
    want = [np.array(e.ids + [2], "<u2").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.encode([t])[0] for t in texts] == want
    assert len(encoder.later) + len(encoder.before[" "]) < 100


def test_latin_words_need_no_whole_tokenizer(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's the end.\nNext, 3,000 of 'em (they'd say \u00e9t\u00e9's)\n", " two  gaps\t and\r\n\n a tail ", "a_b x1y2 \x00\x1c\x7f 'sun' ''ll \u00c6on\n\n\u00fcber", "", " "]
    others = ["\u4e2d\u6587 \u00d7 \u0663 word\u00a0word \u00b2x", "the end<|endoftext|>of it"]
    encoder = tokenfiles.Encoder(path, 2, "<u4")
    want = [np.array(e.ids + [2], "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts + others, add_special_tokens=False)]
    assert encoder.encode(texts + others) == want
    encoder = tokenfiles.Encoder(path, 2, "<u4")
    monkeypatch.setattr(encoder, "_whole", None)
    assert encoder.encode(texts) == want[:len(texts)]


def test_free_licence_is_not_read_into_a_restricted_one(spark):
    texts = ["licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence", "a Creative Commons Attribution 4.0 licence"]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {0: "cc-by-nc-sa", 1: "cc-by"}


def test_small_sources_come_near_their_target(spark):
    sizes = [900, 40, 700, 30, 500, 20, 350, 10, 260, 120]
    rows = [(10 * s + i, " ".join(["w"] * n), s) for s in range(8) for i, n in enumerate(sizes)]
    got = mixing.mix_report(spark.createDataFrame(rows, "doc_id int, text string, source int").selectExpr("doc_id", "text", "string(source) AS source"), (5.0, 2.0, 1.0)).collect()
    for source in range(8):
        mine = [r for r in got if r.doc_id // 10 == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) < 0.1 * mine[0].target
