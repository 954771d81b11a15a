"""License scan and benchmark overlap against plain searches."""

from __future__ import annotations

import re

import pytest

from stowlens.llm import decontaminate, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


LICENSED = [None, "", "Released under the MIT License. Under the MIT\nlicense!", "CC BY-NC 4.0", "cc by", "under the mit", "by nc cc by nc cc by nc",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"]


def test_license_places(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(LICENSED)] + [(None, "cc by nc", 1)] * 2, "doc_id int, text string, pos int")
    got = licenses.scan(docs).collect()
    assert len(got) == len(LICENSED) + 2
    by_id = {r.id: r for r in got}
    places = {i: [(s.label, s.first) for s in r.spans or [] if s.exact] for i, r in by_id.items()}
    assert places == {0: [], 1: [], 2: [("mit", 1), ("mit", 5)], 3: [("cc-by-nc", 0)], 4: [], 5: [],
                      6: [("cc-by-nc", 2), ("cc-by-nc", 5)], 7: [], None: [("cc-by-nc", 0)]}
    changed = [s for s in by_id[7].spans if not s.exact]  # one word replaced, the end missing
    assert [s.label for s in changed] == ["mit"] and 0.7 <= changed[0].coverage < 1


def test_short_notices_by_their_words(spark):
    gpl, cc = "licensed under the GNU General Public License", "licensed under a Creative Commons Attribution"
    cases = [(f"{gpl}, version 3", ["gpl-3"]), (f"{gpl}, either version 3 of it", ["gpl-3"]), (f"{gpl} v3", ["gpl-3"]),
             (f"{gpl}, version 2", []), (f"{gpl}, version 2. 3 files", []), (gpl, []), (f"{gpl.replace('GNU', 'GNU Lesser')}, version 3", []),
             (f"{cc} 4.0 International License", ["cc-by"]), (f"{cc} 3.0 International License", ["cc-by"]),
             (f"{cc}-NonCommercial 4.0 International License", []),
             ("All rights reserved. " * 3, ["all-rights-reserved"] * 3), ("all rights are reserved", [])]
    rows = [(i, f"This is {text}") for i, (text, _) in enumerate(cases)]
    got = licenses.scan(spark.createDataFrame(rows + rows[:1], "doc_id int, text string")).collect()
    assert len(got) == len(cases) + 1
    for r in got:
        assert [s.label for s in r.spans or []] == cases[r.id][1], cases[r.id]


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_overlap(spark, docs, texts, nothing, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", broadcast)
    items = [(1, texts[2]), (2, texts[3] + " tail"), (3, "tail"), (4, None), (5, "..."), (6, " ".join(words(texts[4])[5:9])), (7, texts[2])]
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_overlaps(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            of_item = words(passage)
            n = min(10, len(of_item))
            for s in range(len(of_item) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == of_item[s:s + n]:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        assert got[i] == (len(own), len(hit), sorted(found)), i
    empty = nothing.select("doc_id", "text").withColumnRenamed("doc_id", "item_id")
    assert decontaminate.find_overlaps(docs, empty).where("n_hit > 0").count() == 0
    assert decontaminate.find_overlaps(nothing, spark.createDataFrame(items, "item_id int, text string")).count() == 0
