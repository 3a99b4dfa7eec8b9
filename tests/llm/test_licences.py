import re
from collections import Counter

from scorelab.llm.licences import TEMPLATES, find_licences
from scorelab.sources.tables import read_table

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def pairs(text):
    words = re.findall(WORD, text.lower())
    return Counter(zip(words, words[1:]))


def expected(text, percent=80):
    """Every span of words compared with every template; the best passages that don't overlap."""
    words = re.findall(WORD, (text or "").lower())
    found = []
    for k, (_, template) in enumerate(TEMPLATES):
        own = pairs(template)
        size = own.total()
        for i in range(len(words)):
            seen, common = Counter(), 0
            for j in range(i + 1, min(len(words), i + 2 * size + 1)):
                pair = words[j - 1], words[j]
                seen[pair] += 1
                common += seen[pair] <= own[pair]
                above = 200 * common - percent * (j - i + size)
                if above >= 0:
                    found.append((-above, i - j, i, k, 2 * common / (j - i + size)))
    taken = []
    for x in sorted(found):
        if all(x[2] > y[2] - y[1] or y[2] > x[2] - x[1] for y in taken):
            taken.append(x)
    return [(TEMPLATES[k][0], i, 1 - n, round(d, 9)) for _, n, i, k, d in sorted(taken, key=lambda x: x[2])]


def passages(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    return {r.doc_id: [(p.licence, p.start, p.words, round(p.dice, 9)) for p in r.passages]
            for r in find_licences(docs).collect()}


def test_equals_comparing_every_span_of_words(spark):
    mit, apache = (next(t for name, t in TEMPLATES if name == x and len(t) > 300) for x in ("MIT", "Apache-2.0"))
    # made-up texts around licences
    texts = [None, "", "\n\n", "a", f"Some words.\n{mit}\nMore words of the text.", f"{mit.replace('Software', 'Program')}",
             f"x y\n\n{apache}\n\nThe end.\nReleased under the MIT license", "All rights reserved.\nAll rights reserved.",
             "of the of the of the\n" * 50, mit[:400], "All rights\n", f"{mit} " + "word " * 300, "reserved. All rights",
             "This work is licensed under the\nGNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
             f"{apache.replace('writing', 'a letter')} {mit} All rights reserved. All rights reserved " * 2]
    assert passages(spark, texts) == {i: expected(t) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert find_licences(docs.limit(0)).count() == 0
    assert all(r.licence is None for r in find_licences(docs, []).collect())


def test_notices_that_share_their_line(spark):
    mit = " ".join(TEMPLATES[2][1].split())  # made-up lines around notices
    found = passages(spark, ["Copyright 2020 Acme. All rights reserved.",
                             "Released under the MIT License. See LICENSE for details.",
                             f"A tool for this and that. {mit} It was written in a week and has no tests."])
    assert found == {0: [("all-rights-reserved", 3, 3, 1.0)], 1: [("MIT", 0, 5, 1.0)],
                     2: [("MIT", 6, len(re.findall(WORD, mit.lower())), 1.0)]}


def test_the_right_licence_of_similar_ones(spark):
    gnu = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU%s General
        Public License as published by the Free Software Foundation; either version %s of the License, or (at your option)
        any later version."""
    hope = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU%s General Public License for
        more details."""
    bsd = {name: t for name, t in TEMPLATES if name.startswith("BSD") and len(t) > 300}
    cases = [(f"GPL-{v}.0", gnu % ("", v) + hope % "") for v in "23"]  # made-up file headers
    cases += [(f"LGPL-{v}", gnu % (" Lesser", v) + hope % " Lesser") for v in ("2.1",)]
    cases += [("AGPL-3.0", gnu % (" Affero", "3") + hope % " Affero")]
    cases += [(name, f"Copyright (c) 2020, Acme. All rights reserved. {t}") for name, t in bsd.items()]
    cases += [("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                          "rights to this work."),
              ("Unlicense", "This is free and unencumbered software released into the public domain."),
              ("CC-BY-NC-SA-3.0", "The text is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 "
                                  "Unported License."),
              ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0, as ever.")]
    docs = spark.createDataFrame(list(enumerate(t for _, t in cases)), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in find_licences(docs).collect()}
    assert len(bsd) == 2 and found == {i: name for i, (name, _) in enumerate(cases)}


def test_notices_of_the_documents_table(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = find_licences(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "All rights reserved."]
    for row in rows:
        assert row.n_passages >= sum(n in row.text.split("\n") for n in notices)
    assert sum(r.n_passages for r in rows) > 10
