"""Archives read back as written, in whole and through the index; license notices."""

from __future__ import annotations

import base64
import hashlib
import textwrap

from basketry.llm import licenses, warc


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: payloads that look like records, repeats, NULLs, and a URL with a line break.
    html = {
        1: "<p>one</p>", 2: "<p>one</p>", 3: None, 4: "", 5: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb",
        6: "é\U0001f600" * 5000, 7: "<p>one</p>", 8: "\r\n\r\n",
    }
    urls = {1: "http://www.b.example.com/x?q=1#top", 2: None, 3: "no url\r\nEvil: yes", 4: "https://a.example.com/"}
    rows = [(i, urls.get(i, f"http://site{i % 2}.example.org/{i}"), h) for i, h in html.items()] + [(None, "http://z.example", "last")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives, index = str(tmp_path / "archives"), str(tmp_path / "index")
    warc.write_archives(pages, archives, archive_bytes=2000)
    warc.write_index(warc.captures(spark, archives), index, block_captures=2)
    got = {r.page_id: r for r in warc.read_records(spark, warc.all_entries(spark, index)).collect()}
    assert set(got) == {*html, None}
    first = {2: 1, 7: 1, 4: 3}
    for i, h in html.items():
        r, payload = got[i], (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to, r.html) == (("revisit", first[i], None) if i in first else ("response", None, h or ""))
    found = warc.read_records(spark, warc.find(spark, index, ["http://WWW.b.example.com/x?q=1", "http://site1.example.org/5", "http://none.example/"]))
    assert sorted(r.page_id for r in found.collect()) == [1, 5]


def test_small_payloads_need_not_be_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), revisit_from=3)
    warc.write_index(warc.captures(spark, str(tmp_path / "a")), str(tmp_path / "i"))
    rows = warc.read_records(spark, warc.all_entries(spark, str(tmp_path / "i"))).collect()
    assert {r.page_id: r.refers_to for r in rows} == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.captures(spark, str(tmp_path / "a")).count() == 0


def test_notices(spark, odd_docs, no_docs):
    apache = licenses.TEMPLATES[1][1]
    texts = {
        1: "Some prose here.\nReleased under the MIT License.",
        2: "# " + apache.replace(" software ", "\n# software ").replace("WARRANTIES", "WARRANTY"),
        3: "This work is licensed under the GNU General Public License, version 7.",
        4: "You need a driving licence to drive, and permission from your parents.",
        5: "Licensed under CC BY 4.0. More text follows. " + "word " * 50000 + "\nLicensed under CC BY-NC 4.0.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = licenses.find_notices(docs).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(1, "MIT"), (2, "Apache-2.0"), (5, "CC-BY-4.0"), (5, "CC-BY-NC-4.0")]
    by_doc = {r.doc_id: r for r in rows}
    assert texts[1][by_doc[1].start :][: by_doc[1].length] == "Released under the MIT License"
    assert (by_doc[2].missing, by_doc[2].added) == ("warranties", "warranty") and by_doc[1].missing == ""
    assert licenses.find_notices(odd_docs).count() == 0 and licenses.find_notices(no_docs).count() == 0


def test_notices_that_follow_each_other(spark):
    # Made-up authors and prose around real notices.
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    texts = {
        1: "Copyright (c) 2020 The Example Project Authors.\n" + mit,
        2: "Copyright (c) 2020 The Example Project Authors.\nIt was a sunny day.\nNobody went out.\n" + mit,
        3: apache + "\n" + mit + " " + apache,
    }
    rows = licenses.find_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.license) for r in rows) == [
        (1, texts[1].index(mit), "MIT"),
        (2, texts[2].index(mit), "MIT"),
        (3, 0, "Apache-2.0"),
        (3, len(apache) + 1, "MIT"),
        (3, len(apache) + len(mit) + 2, "Apache-2.0"),
    ]


def test_whole_bsd_licenses(spark):
    # The license texts are real, the holder is made up.
    templates = {name: text for name, text in licenses.TEMPLATES if name.startswith("BSD") and len(text) > 500}
    wrap = lambda text: "Copyright (c) 2020, Example Authors\nAll rights reserved.\n\n" + textwrap.fill(
        text.replace(" Redistributions", " * Redistributions").replace(" Neither", " * Neither"), 75
    )
    advertising = " All advertising materials mentioning features or use of this software must display an acknowledgement. Neither"
    texts = {
        1: wrap(templates["BSD-2-Clause"]),
        2: wrap(templates["BSD-3-Clause"]),
        3: wrap(templates["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor")),
        4: wrap(templates["BSD-3-Clause"].replace(" Neither", advertising)),
        5: wrap(templates["BSD-3-Clause"]) + "\n\n" + wrap(templates["BSD-2-Clause"]),
    }
    rows = licenses.find_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in rows] == [
        (1, "BSD-2-Clause"), (2, "BSD-3-Clause"), (3, "BSD-3-Clause"), (4, "LicenseRef-BSD"), (5, "BSD-3-Clause"), (5, "BSD-2-Clause"),
    ]
    assert all(r.length > 1000 for r in rows if r.license != "LicenseRef-BSD")


def test_sister_licenses_are_told_apart(spark):
    # Real notices in their usual wording.
    gnu = (
        "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as"
        " published by the Free Software Foundation, either version {3} of the License, or (at your option) any later version."
    )
    texts = {
        gnu.format("program", ";", "", "2"): ["GPL-2.0-or-later"],
        gnu.format("program", ":", "", "3"): ["GPL-3.0-or-later"],
        gnu.format("library", ";", "Lesser ", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("program", ":", "Lesser ", "3"): ["LGPL-3.0-or-later"],
        gnu.format("program", ":", "Affero ", "3"): ["AGPL-3.0-or-later"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "This work is licensed under the GNU General Public License, version 2 or later.": ["GPL-2.0-or-later"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": [],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": [],
        "Released under the License.": [],
    }
    scanner = licenses.Scanner()
    assert {text: [notice[0] for notice in scanner.notices(text)] for text in texts} == texts
