"""Corpus operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portico.llm import (decontamination, exact_dedup, language, license_scan, packing, personal_data,
                         repeated_passages, url_filter, web_archive)
from portico.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, shared string, score string, kept string, spans string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, so that only copied passages repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7))) for _ in range(words)]


def odd_texts() -> list[str | None]:
    """Copies, near copies, shared passages, and odd texts; all made up for the tests."""
    base, passage = prose(1, 120), prose(2, 40)
    near = [*base]
    near[60] = "changed"
    return [None, "", " \n\t", "one", "One", "a b c d", " ".join(base), " ".join(base).upper(), " ".join(near),
            " ".join(prose(3, 50) + passage), " ".join(passage + prose(4, 50)), " ".join(passage * 3),
            " ".join(prose(5, 20000)), "é ü \x85 ß ｆ", "a " * 300, "same same", "same same", "x" * 5000,
            "one <|endoftext|> two  <|endoftext|><|endoftext|>\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "s", "k", "p") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing):
    rows = {r.doc_id: r for r in exact_dedup.mark_duplicates(docs).collect()}
    texts = [(t or "").translate(LOWER) for t in odd_texts()]
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        same = [k for k, other in enumerate(texts) if other == t]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
        assert rows[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.mark_duplicates(nothing).count() == 0


def test_exact_copies_with_null_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "A"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.mark_duplicates(rows).collect()
    assert sorted((r.text, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        ("A", 3, 3, True), ("a", 3, 3, False), ("a", 3, 3, False), ("b", 0, 1, True)]


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (102, 101), (7, 7), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {100: 100, 101: 100, 102: 100}


def test_repeated_passages(docs, nothing):
    seen, rows = set(), {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    for i, t in enumerate(odd_texts()):
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            if run in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(run)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(words), sum(gone), kept)
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_decontamination(spark, docs, nothing):
    passage = prose(2, 40)
    items = spark.createDataFrame([(1, " ".join(passage[5:25])), (2, "A, b: C"), (3, None), (None, "same same"),
                                   (1, " ".join(passage[5:25]))], "item_id long, text string")
    windows = {tuple(passage[k:k + 10]): "1" for k in range(5, 16)} | {("a", "b", "c"): "2", ("same", "same"): ""}
    rows = {r.doc_id: r for r in decontamination.mark_contaminated(docs, items).collect()}
    for i, t in enumerate(odd_texts()):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
        hit, names = set(), set()
        for n in (2, 3, 10):
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= {*range(k, k + n)}
                    names.add(windows[tuple(words[k:k + n])])
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].contaminated) == (
            len(words), len(hit), len(names), bool(hit))
        assert rows[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    assert decontamination.mark_contaminated(nothing, items).count() == 0
    assert not decontamination.mark_contaminated(docs, items.where("false")).where("contaminated").count()


def test_packing_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    whole: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(whole.get(p.doc_id, b"")) and len(p.token_ids) == 4 * p.length
        whole[p.doc_id] = whole.get(p.doc_id, b"") + bytes(p.token_ids)
    for i, t in enumerate(odd_texts()):
        assert np.frombuffer(whole[i], "<u4").tolist() == plain.encode(t or "", add_special_tokens=False).ids + [1]
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(nothing, path).count() == 0


def test_language_on_held_out_text(spark, nothing):
    rng = random.Random(3)
    parts = {"aa": ["kel", "mor", "tin", "sab"], "bb": ["ou", "eau", "ille", "ré"]}  # made-up languages

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40))
    rows = [(i, text(lang), lang) for i in range(30) for lang in parts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    automata = language.fit_languages(docs.where("doc_id < 10"))
    found = language.predict_language(docs.where("doc_id >= 10"), automata)
    assert found.where("lang_pred = lang and score between 0 and 1").count() == 40
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, automata).collect()} == {("und", 0.0)}
    assert language.predict_language(nothing, language.fit_languages(docs.where("false"))).count() == 0
    assert language.predict_language(docs, []).where("lang_pred != 'und'").count() == 0


def test_personal_data(spark, nothing):
    # addresses and numbers made up for the test
    texts = ["é mail a.b@x.example.com, b@y", "at 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5", "4111 1111 1111 1111 and 4111111111111112",
             "+1 (017) 555-7713.", None, "", "9" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in r.base_spans]
             for r in personal_data.find_personal_data(rows).collect()}
    assert found == {0: [("email", "a.b@x.example.com")], 1: [("ip", "10.0.0.255"), ("ip", "1.2.3.4")],
                     2: [], 3: [("phone", "+1 (017) 555-7713")], 4: [], 5: [], 6: []} | {
                         2: [("card", "4111 1111 1111 1111")]}
    assert personal_data.find_personal_data(nothing).count() == 0


def test_contexts_reveal_unmatched_identifiers(spark):
    known = [(i, f"visit host: 10.1.{100 + i}.7 today") for i in range(20)]
    rows = spark.createDataFrame([*known, (99, "visit host: 10.1.999.7 today")], "doc_id long, text string")
    row = personal_data.find_personal_data(rows).where("doc_id = 99").first()
    assert row.base_spans == [] and [(s.kind, s.start, s.end) for s in row.spans] == [("ip", 12, 22)]


def test_url_rules_and_judge(spark):
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "bad.org/x/")]
    urls = ["http://A.ORG/p?q#f", "https://www.bad.org/x/1", "http://bad.org/y", "http://notbad.org/x/", None, "x", "http://h"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    rows = {r.page_id: (r.host, r.path, r.rule) for r in found.collect()}
    assert rows == {0: ("a.org", "/p", "org/"), 1: ("www.bad.org", "/x/1", "bad.org/x/"), 2: ("bad.org", "/y", "org/"),
                    3: ("notbad.org", "/x/", "org/"), 4: ("", "", None), 5: ("", "", None), 6: ("h", "", None)}
    labelled = spark.createDataFrame([(f"{w}{i}.com", "/", w == "news") for i in range(40) for w in ("news", "casino")],
                                     "host string, path string, allowed boolean")
    new = spark.createDataFrame([("http://news77.com/",), ("http://casino99.com/",)], "url string")
    judged = {r.host: r.verdict for r in url_filter.judge_urls(new, [], labelled=labelled).collect()}
    assert judged == {"news77.com": "allow", "casino99.com": "block"}


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"), ("a/b/d/COPYING", license_scan.TEMPLATES["GPL-3.0"]),
             ("a/b/d/e/f.py", None), ("g.py", "x"), (None, ""), ("a/own.py", "# Licensed under CC BY-NC 4.0.")]
    found = {r.path: (r.license, r.found) for r in license_scan.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/b/c.py": ("MIT", "inherited"), "a/b/d/COPYING": ("GPL-3.0", "own"),
                     "a/b/d/e/f.py": ("GPL-3.0", "inherited"), "g.py": (None, None), None: (None, None),
                     "a/own.py": ("CC-BY-NC-4.0", "own")}


def test_archives_round_trip(spark, tmp_path):
    def archive(version: int, more: str, pages: list[tuple[str, bytes]]) -> bytes:
        block = f"{version} 0 Test\nfields\n".encode()
        return b"filedesc://t 0.0.0.0 20200101000000 text/plain %d\n" % len(block) + block + b"\n" + b"".join(
            f"{url} 1.2.3.4 20200102030405 text/html {more}{len(body)}\n".encode() + body + b"\n" for url, body in pages)
    pages = [("u:1", b"one\r\n\r\nWARC/1.1 two"), ("u:2", b""), ("u:3", b"\xff\x00\n"), ("u:4", b"one\r\n\r\nWARC/1.1 two")]
    files = [(archive(1, "", pages[:2]),), (archive(2, "200 - - 0 f ", pages[2:]),), (None,), (archive(1, "", [("u:5", b"cut")])[:-2],)]
    records = web_archive.convert_archives(spark.createDataFrame(files, "content binary"))
    web_archive.write_warc(web_archive.mark_revisits(records, "target_uri"), str(tmp_path / "warc"))
    back = {r.target_uri: r for r in web_archive.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: (r.payload_bytes, r.payload_digest) for u, r in back.items()} == {
        u: (len(b), web_archive.sha1_base32(b)) for u, b in [*pages, ("u:5", b"cu")]}
    assert {u: r.refers_to_uri for u, r in back.items() if r.record_type == "revisit"} == {"u:1": "u:4"}
    assert bytes(back["u:4"].payload) == pages[0][1] and back["u:4"].date == "2020-01-02T03:04:05Z"
