"""Snapshot removal and rendering of chats; licence notices with small differences."""

from tillroll.llm.chat import chat_texts, maximal_conversations, render
from tillroll.llm.licenses import WORDINGS, LicenseScan, _plain, _words, license_notices

TURNS = "conv_id long, turn int, role string, text string, segment string"


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns for this test.
    long = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    convs = {1: long[:1], 2: long[:2], 3: long, 4: long, 5: [("user", "hi"), ("assistant", "other")], 6: [(None, None)]}
    rows = [(c, i, *turn, "x") for c, turns in convs.items() for i, turn in enumerate(turns)]
    rows += [rows[0], (7, None, "user", "a<|im_end|>b", "x")]
    rows += [(8, i, "user", str(i), "x") for i in range(2500)] + [(9, i, "user", str(i), "x") for i in range(1700)]
    turns = spark.createDataFrame(rows, TURNS)
    kept = maximal_conversations(turns)
    assert {r.conv_id: r.copies for r in kept.collect()} == {3: 2, 5: 1, 6: 1, 7: 1, 8: 1}
    texts = {r.conv_id: r for r in render(turns, kept).collect()}
    assert texts[3].text == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in long)
    assert texts[7].text.count("<|im_end|>") == 1
    assert texts[8].turns == 2500
    assert texts[8].text == "".join(f"<|im_start|>user\n{i}<|im_end|>\n" for i in range(2500))
    assert len(texts) == 5
    assert maximal_conversations(turns.limit(0)).count() == 0


def test_stored_conversations(spark, sf0001):
    assert chat_texts(spark, sf0001).count() > 0


def test_notices_are_named_by_their_exact_wording(make_docs):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of this Software."""
    docs = make_docs(
        (1, "Some prose.\nLicensed under CC BY-NC 4.0.\nMore prose."),
        (2, "Licensed under CC BY 4.0."),
        (3, f"intro\n{mit}\nend"),
        (4, "He lost his driving licence and had no permission to leave."),
        (5, None),
        (6, ""),
        (7, "This work is licensed under the GNU General Public License, version 2."),
    )
    found = {r.doc_id: r for r in license_notices(docs).collect()}
    assert {k: r.license for k, r in found.items()} == {
        1: "CC-BY-NC-4.0", 2: "CC-BY-4.0", 3: "MIT", 7: "GPL-2.0-only"
    }
    assert (found[1].line, found[1].differences) == (1, [])
    assert sorted(found[3].differences) == ["+this", "-the"]
    assert all(r.saved > 0 for r in found.values())


def test_headers_with_their_usual_line_breaks(make_docs):
    gpl = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
    mpl = """  This Source Code Form is subject to the terms of the Mozilla Public
  License, v. 2.0. If a copy of the MPL was not distributed with this
  file, You can obtain one at http://mozilla.org/MPL/2.0/."""
    docs = make_docs((1, f"intro\n\n{gpl}\n\nmore"), (2, mpl), (3, f"{'plain words ' * 500}\n{gpl}"))
    found = {(r.doc_id, r.license, r.line, r.lines, r.block) for r in license_notices(docs).collect()}
    assert found == {
        (1, "GPL-3.0-or-later", 2, 4, gpl), (2, "MPL-2.0", 0, 3, mpl), (3, "GPL-3.0-or-later", 1, 4, gpl)
    }


def test_neighbouring_notices_are_all_reported(make_docs):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    docs = make_docs((1, f"{mit}\n{apache}"), (2, f"{mit}\nor\n{mit} {apache}"))
    found = sorted((r.doc_id, r.line, r.license) for r in license_notices(docs).collect())
    assert found == [
        (1, 0, "MIT"), (1, 1, "Apache-2.0"), (2, 0, "MIT"), (2, 2, "Apache-2.0"), (2, 2, "MIT")
    ]


def test_usual_short_phrasings_and_variants(make_docs):
    opening = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution."""
    third = """3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""
    header = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    wanted = {
        "Licensed under the MIT License.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Distributed under the GPLv2+.": ["GPL-2.0-or-later"],
        "Distributed under the GPLv2.": ["GPL-2.0-only"],
        "Available under the GNU Affero General Public License v3.0": ["AGPL-3.0-only"],
        "Published under the GPL.": ["GPL"],
        opening: ["BSD-2-Clause"],
        f"{opening}\n{third}": ["BSD-3-Clause"],
        header: ["LGPL-2.1-or-later"],
        "Students under the MIT programme need a licence.": [],
        "License: MIT": ["MIT"],
        "Licensed MIT.": ["MIT"],
        "MIT License\n\nCopyright (c) 2020 A. Writer": ["MIT"],
        "This project is MIT licensed.": ["MIT"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Boost Software License - Version 1.0 - August 17th, 2003": ["BSL-1.0"],
        "Licensed under the zlib license.": ["Zlib"],
        "Released under MIT.": ["MIT"],
        "The film was released under a new title, and the driver is licensed in Boston.": [],
    }
    found = {i: [] for i in range(len(wanted))}
    for row in license_notices(make_docs(*enumerate(wanted))).collect():
        found[row.doc_id].append(row.license)
    assert [sorted(names) for names in found.values()] == list(wanted.values())


def test_compression_ranks_like_trying_every_wording_everywhere():
    scan = LicenseScan()
    filler = "plain words without any meaning here "
    for name, wording in WORDINGS:
        text = f"{filler}{wording} {filler}"
        words, _ = _words(_plain(text))
        fits = [
            (scan.saved(words[i : i + len(known)], tuple(known))[0], licence)
            for licence, known, *_ in scan.known
            for i in range(len(words) - len(known) + 1)
            if words[i : i + len(known)] == known
        ]
        assert max(fits)[1] == name
        assert [notice[0] for notice in scan.notices(text)] == [name]
