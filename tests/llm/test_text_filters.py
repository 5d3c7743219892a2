"""Quality rules, benchmark passages, repeated passages and licenses on small rows with odd ones among them."""

import random
import re
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from satlake.llm import decontamination, license_scan, quality_rules, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = ("Deep rivers carry cold water past quiet towns and old mills. Nobody there counts the boats that go by at night, "
           "and few remember who built the bridge. In spring the banks turn green again.")


def odd_texts(seed=3):
    rnd = random.Random(seed)
    words = ["the", "The", "and", "of", "x#y", "$$", "é", "a|b", "\x0b", "word", "line\nthe", "\n\n", "der", "\r\n"]
    texts = [None, "", " \n\t", "word", "the " * 3000, "a b c d e f g h " * 9]
    return texts + [" ".join(rnd.choices(words, k=rnd.randint(1, 80))) for _ in range(60)]


def test_quality_counts_equal_a_plain_count(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        seen, inside = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7)), set()
        for i in range(len(words) - 7):
            if seen[tuple(words[i:i + 8])] > 1:
                inside |= set(range(i, i + 8))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed)
        assert not (row.base_failed and row.kept)


def test_filter_on_the_verdict_ends(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (2, "### $$$ " * 30)], "doc_id int, text string")
    assert [r.doc_id for r in quality_rules.apply_quality_rules(docs).where("kept").collect()] == [1]


def plain_hits(text, items):
    low = lambda t: TOKEN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = low(text), set(), set()
    for item, item_text in items:
        own = low(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_hits_equal_a_plain_search_in_one_pass_and_in_several(spark):
    items = [("b", PASSAGE), ("a", PASSAGE.upper()), ("short", "ünder the SEA"), ("none", "..."), ("null", None), ("b", PASSAGE)]
    texts = odd_texts() + [f"é {PASSAGE[20:160]}! tail", "x under the sea; ünder  the\nSEA", PASSAGE * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("hit_items", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for chars in (decontamination.PASS_CHARS, 200):
        found = decontamination.find_benchmark_passages(docs, benchmark, pass_chars=chars)
        for row in found.collect():
            n_hit = sum(s["end"] - s["first"] for s in row.hit_words)
            assert (row.n_words, n_hit, row.hit_items) == plain_hits(texts[row.doc_id], items)
    cut = {r.doc_id: r.text for r in decontamination.without_passages(found).collect()}
    assert cut[len(texts) - 2] == "x under the sea; " and cut[0] is None
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).where("size(hit_items) > 0").count() == 0


def test_repeated_passage_is_cut_from_all_but_the_first_text(spark):
    texts = {1: f"First text here. {PASSAGE}", 2: f"Other words é come before {PASSAGE} and some after it", 3: "Short line.\n" * 2,
             4: None, 5: "", 6: f"{PASSAGE}\nown end. {PASSAGE}", 7: "Nothing in common with any other text at all, not one line."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string").withColumn("removed", F.lit("clash"))
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert all(got[k].text == texts[k] and not got[k].removed for k in (1, 3, 4, 5, 7))
    assert "few remember" not in got[2].text and got[2].text.endswith("and some after it")
    assert got[6].text == "own end. "
    for k in (2, 6):
        spans = [(s["start"], s["end"]) for s in got[k].removed]
        rest = "".join(c for i, c in enumerate(texts[k]) if not any(a <= i < b for a, b in spans))
        assert rest == got[k].text and {s["first_id"] for s in got[k].removed} <= {1, 6}
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_compared_where_equal_ones_meet(spark):
    rows = [(2, f"a b c {PASSAGE}"), (2, PASSAGE), (1, None), (None, PASSAGE), (3, f"{PASSAGE} d"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = substring_dedup.remove_repeated_passages(docs)
        plan = cut._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One shuffle by digest, one by text, and one of the texts themselves.
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 3
    # Rows that share an id keep theirs, and so does a row without one.
    got = {(r.doc_id, r.text) for r in cut.collect()}
    assert {r for r in rows if r[0] != 3} <= got and len(got) == len(rows)
    assert [[s["first_id"] for s in r.removed] for r in cut.where("doc_id = 3").collect()] == [[2]]


def plain_copies(texts, size):
    """For every text, the words in a run of ``size`` words that begins earlier in it or is in a text before it.

    The same goes for whole lines of fewer words, from the least number on.
    """
    seen, copied = set(), []
    for text in texts:
        words = TOKEN.findall(text.lower())
        copied.append(set())
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in seen:
                copied[-1] |= set(range(i, i + size))
            seen.add(tuple(words[i:i + size]))
        at = 0
        for line in text.lower().split("\n"):
            own = tuple(TOKEN.findall(line))
            if substring_dedup.MIN_LINE_WORDS <= len(own) < size:
                if own in seen:
                    copied[-1] |= set(range(at, at + len(own)))
                seen.add(own)
            at += len(own)
    return copied


def test_passages_are_found_whatever_their_punctuation(spark):
    rnd = random.Random(11)
    fresh = lambda n, sep=" ": sep.join(f"w{rnd.randrange(10**9)}" for _ in range(n))
    passage, short = fresh(30), fresh(12, ". ")
    texts = [f"{fresh(9)} {passage} {fresh(9)}", f"{fresh(40)} {passage} {fresh(7)}", f"{fresh(5)}, {passage[60:]} {fresh(5)}. {short}",
             f"{fresh(3)} {short} {fresh(30)}", "again and " * 40, fresh(19), fresh(20)]
    texts += [texts[-2], texts[-1], f"{passage.replace(' ', '. ')}? {texts[6]}"]
    texts += [" ".join(rnd.choices(["a", "b.", "C"], k=rnd.randint(1, 60))) for _ in range(30)]
    # A menu line that many texts have, in several spellings, and lines of other lengths around it.
    menu = ["Home - News - About us - Contact - Terms of use (all)", "home news about us contact terms of use all"]
    texts += ["\n".join([fresh(rnd.choice([3, 12, 25])), rnd.choice(menu), fresh(7), rnd.choice(["Read more", menu[0], fresh(9)])]) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for size in (20, 5, 1):
        expected = plain_copies(texts, size)
        for row in substring_dedup.remove_repeated_passages(docs, min_words=size).collect():
            words = TOKEN.findall(texts[row.doc_id].lower())
            assert TOKEN.findall(row.text.lower()) == [w for i, w in enumerate(words) if i not in expected[row.doc_id]]
            assert sum(s["n_words"] for s in row.removed) == len(expected[row.doc_id])
            assert all(s["first_id"] <= row.doc_id for s in row.removed)


def test_license_texts_match_in_other_spellings(spark):
    isc = next(text for name, text in license_scan.KNOWN_TEXTS if name == "ISC" and len(text) > 100)
    texts = ["Copyright (c) 2020 A. Name\n\n" + isc.replace("License", "LICENCE").replace(",", " -"), "Some text.\nreleased under the  MIT licence!",
             isc + " and more", None, "", "Copyright 2020"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, license string")
    got = sorted(map(tuple, license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()))
    assert got == [(0, "ISC", []), (1, None, ["MIT"]), (2, None, []), (3, None, []), (4, None, []), (5, None, [])]


def wrapped(text, width):
    return "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))


def test_license_texts_match_at_any_line_width(spark):
    full = [(name, text) for name, text in license_scan.KNOWN_TEXTS if len(text) > 100]
    owners = ["Copyright (c) 2020 A. Name", "(C) 2020 A. Name", "© A. Name", "Copyright A. Name", "Copyright <year> <owner>"]
    rows = [(name, wrapped(text, width).replace("\n\n", f"\n\n{owners[width % 5]}\n\n", 1)) for name, text in full for width in range(20, 120)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id int, text string")
    got = {r.doc_id: r.text_license for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert got == {k: name for k, (name, _) in enumerate(rows)}


def test_whole_license_texts_are_known(spark):
    texts = license_scan.full_texts()
    assert {name for name, _ in texts} == {"Apache-2.0", "GPL-2.0", "GPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0",
                                         "LGPL-2.1", "LGPL-3.0", "GFDL-1.2", "GFDL-1.3", "Artistic-1.0-Perl"}
    bsd = next(text for name, text in texts if name == "BSD-3-Clause" and "*" in text)
    mit = next(text for name, text in license_scan.KNOWN_TEXTS if name == "MIT" and len(text) > 100)
    apache = next(text for name, text in texts if name == "Apache-2.0")
    texts += [("BSD-3-Clause", "Copyright (c) 2020, A. Name\nAll rights reserved.\n\n" + bsd.replace("the copyright holder nor", "A. Name nor")),
              ("MIT", mit.removeprefix("MIT License")), ("Apache-2.0", apache[:apache.index("APPENDIX")]), (None, apache[:5000])]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.text_license for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert got == {k: name for k, (name, _) in enumerate(texts)}


def test_headers_of_source_files_are_recognised(spark):
    headers = {
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in': "Apache-2.0",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD-3-Clause", "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "// SPDX-License-Identifier: LGPL-3.0-or-later\nint x;": "LGPL-3.0",
        "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.": "BSD-3-Clause",
        """ *  This program is free software; you can redistribute it and/or modify
 *  it under the terms of the GNU General Public License as published by
 *  the Free Software Foundation; either version 2 of the License, or
 *  (at your option) any later version.""": "GPL-2.0"}
    docs = spark.createDataFrame([(k, f"import x\n\n{text}\n\ny = 1") for k, text in enumerate(headers)], "doc_id int, text string")
    known = license_scan.known_licenses(spark)
    got = {r.doc_id: r.line_licenses for r in license_scan.scan_licenses(docs, known).collect()}
    assert got == {k: [name] for k, name in enumerate(headers.values())}
    assert license_scan.scan_licenses(docs.limit(0), known).count() == 0
    assert all(not r.line_licenses for r in license_scan.scan_licenses(docs, known.limit(0)).collect())


def test_notices_equal_a_plain_lookup_of_lines(spark):
    rnd = random.Random(4)
    plain = lambda text: " ".join(re.findall(r"[^\W_]+", text.lower()))
    known = [("A", "use it as you like"), ("B", "use it"), ("C", "as you like but ask first"), ("B", "as you like")]
    words = "use it as you like but ask first".split()
    part = lambda at: (words * 3)[at:at + rnd.randint(1, 16)]
    texts = ["".join(w + rnd.choice(["\n", " ", " ", ".\n\n# "]) for w in part(rnd.randrange(8))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in license_scan.scan_licenses(docs, license_scan.known_licenses(spark, known)).collect():
        lines = [line for line in map(plain, texts[row.doc_id].split("\n")) if line]
        runs = {" ".join(lines[i:i + n]) for i in range(len(lines)) for n in range(1, license_scan.NOTICE_LINES + 1)}
        assert row.line_licenses == sorted({name for name, text in known if text in runs})
        assert row.text_license == min((name for name, text in known if text == " ".join(lines)), default=None)
