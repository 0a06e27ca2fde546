"""Licence notices in documents: passages that repeat a known wording.

Only the surroundings of licence words are searched, in overlapping windows wide
enough for the longest wording, so line breaks do not matter.  For every wording a
block of its own length is cut where the text resembles it, and compressed with the
wording as a raw dictionary.  Of blocks that overlap, the one that saves most bytes
wins, provided that its exact word differences confirm it; else the next one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.decontamination import best_match, letter_masks
from tillroll.sources.tables import read_named

#: Short names by SPDX identifier; without a version or variant only the family is known.
NAMES = {
    "MIT": ("MIT License", "MIT/Expat License", "Expat License"),
    "Apache": ("Apache License",),
    "Apache-2.0": ("Apache License 2.0", "Apache Software License 2.0", "Apache 2.0"),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL 2.0", "MPLv2", "MPLv2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "EPL 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0", "Creative Commons Zero"),
    "BSL-1.0": ("Boost Software License", "Boost Software License 1.0"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense", "Unlicense License"),
    **{
        f"CC-{short}{version}": (f"CC {short}{version}", f"Creative Commons {name}{version}")
        for version in ("", "-3.0", "-4.0")
        for short, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    },
}
#: Family, name and versions of the GNU licences.
GNU = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
LATER = ("or later", "or any later version", "or (at your option) any later version")
PUBLISHED = "as published by the Free Software Foundation"
#: What stands before a short name, before a name or SPDX identifier, and between two of them.
INTROS = (
    "under", "under the", "under a", "under an", "under either the", "under either of", "under either of the",
    "under the terms of", "under the terms of the", "under the terms of either the",
    "under the terms and conditions of the",
)
TAGS = (
    "SPDX-License-Identifier:", "License:", "Licensed", "Licensed under", "Released under", "Released under the",
    "Distributed under",
)
JOINS = tuple(
    f"{noun}{join}{article}" for noun in ("", "License ") for join in ("or", "and") for article in ("", " the", " a")
)

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_NOTICES = " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_ADVERTISING = " All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the copyright holder."
BSD_NAMES = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."


def _gnu_names() -> Iterator[tuple[str, str]]:
    """Short names of the GNU licences, with their identifiers."""
    for family, full, versions in GNU:
        bases = (full, f"{full} ({family})", f"GNU {family}", family, f"{family} License")
        yield from ((family, base) for base in bases)
        for version in versions:
            only, later = f"{family}-{version}-only", f"{family}-{version}-or-later"
            numbers = {version, version.removesuffix(".0")}
            names = [f"{base} {version}" for base in (*bases, f"{full} {PUBLISHED},")]
            names += [f"{gnu}{family}v{number}" for gnu in ("", "GNU ") for number in numbers]
            names += [f"version {version} of the {base}" for base in bases]
            for name in names:
                yield only, name
                yield from ((later, f"{name} {end}") for end in LATER)
            yield from ((later, f"version {version} or later of the {base}") for base in bases)
            yield from ((later, f"{base} {number}+") for base in bases for number in numbers)
            yield from ((later, f"{family}v{number}+") for number in numbers)


def _gnu_headers() -> Iterator[tuple[str, str]]:
    for family, full, versions in GNU:
        for version in versions:
            published = f"under the terms of the {full} {PUBLISHED}"
            later = f"{published}, either version {version} of the License, or (at your option) any later version."
            yield f"{family}-{version}-only", f"This work is licensed under the {full}, version {version}."
            for start in ("", "This program is free software: you can redistribute it and/or modify it "):
                yield f"{family}-{version}-or-later", start + later


#: Longer wordings by SPDX identifier, which may differ a little in a text.
WORDINGS = (
    *_gnu_headers(),
    ("BSD", BSD_OPENING),
    ("BSD-2-Clause", BSD_OPENING + BSD_NOTICES),
    ("BSD-3-Clause", BSD_OPENING + BSD_NOTICES + BSD_NAMES),
    ("BSD-4-Clause", BSD_OPENING + BSD_NOTICES + BSD_ADVERTISING + BSD_NAMES),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("MIT", "MIT License Copyright"),
    ("MIT", "MIT License (MIT) Copyright"),
    ("ISC", "ISC License Copyright"),
    ("BSD-2-Clause", "BSD 2-Clause License Copyright"),
    ("BSD-3-Clause", "BSD 3-Clause License Copyright"),
    ("all-rights-reserved", "All rights reserved."),
)
#: Every notice has at least one of these.
CUES = (
    r"(?i)licen[sc]|copyright|permission|permitted|redistribut|software|warrant|rights|conditions|notice"
    r"|released\s+under|distributed\s+under|\b(?:[al]?gpl|bsd|mpl|epl|cc0|cc[\s-]+by|creative\s+commons|apache)"
)
#: A word; ``version 2.0``, ``v. 2`` and ``2`` are the same one.
WORD = re.compile(r"\b(?:(?:version\s+|v\.?\s*)?(?P<number>\d++(?:\.\d++)*+\b\+?)|\w+(?:\.\w+)*(?:(?<=\d)\+)?)")
MOST_DIFFERENCES = 0.1
RESULT = "license string, line int, lines int, saved double, differences array<string>, block string"


def _words(text: str) -> tuple[list[str], list[int]]:
    """Words in lower case and where they start."""
    found = list(WORD.finditer(text))
    return [(m["number"] or m[0]).removesuffix(".0") for m in found], [m.start() for m in found]


def _plain(text: str) -> str:
    return text.lower().replace("licence", "license")


def _table(phrases: Iterable[tuple[str, str]]) -> dict[tuple[str, ...], str]:
    return {tuple(_words(_plain(phrase))[0]): name for name, phrase in phrases}


def _end(table: dict[tuple[str, ...], str], words: list[str], at: int) -> int:
    """Where the longest phrase of the table that starts at ``at`` ends, or 0."""
    sizes = range(min(max(map(len, table)), len(words) - at), 0, -1)
    return next((at + n for n in sizes if tuple(words[at : at + n]) in table), 0)


class LicenseScan:
    """Searches texts for the known wordings."""

    def __init__(self) -> None:
        self.packer = zstandard.ZstdCompressor(level=3)
        self.known = []
        for name, wording in WORDINGS:
            words, _ = _words(_plain(wording))
            self.known.append((name, words, set(words), letter_masks(words), letter_masks(words[::-1])))
        names = _table([*((spdx, name) for spdx, names in NAMES.items() for name in names), *_gnu_names()])
        spdx = {*names.values()}
        tags = names | _table((i, tag) for i in spdx for tag in {i, i.removesuffix("-only")} - (spdx - {i}))
        self.joins = _table(("", join) for join in JOINS)
        self.phrases = [
            (_table(("", intro) for intro in intros), table)
            for intros, table in (
                (INTROS, names),
                (TAGS, tags),
                (("is", "are"), {(*words, "licensed"): name for words, name in tags.items()}),
            )
        ]
        longest = max(len(words) for _, words, *_ in self.known)
        self.reach = longest + int(longest * MOST_DIFFERENCES)

        self.packer_for = lru_cache(maxsize=2 * len(self.known))(self._packer_for)

    @staticmethod
    def _packer_for(wording: tuple[str, ...]) -> zstandard.ZstdCompressor:
        known = " ".join(wording).encode("utf-8", "replace")
        raw = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=raw)

    def saved(self, block: list[str], wording: tuple[str, ...]) -> tuple[int, float]:
        """Bytes that the compressed block saves with the wording as a dictionary, and their share."""
        data = " ".join(block).encode("utf-8", "replace")
        alone = len(self.packer.compress(data))
        saved = alone - len(self.packer_for(wording).compress(data))
        return saved, saved / alone

    def short_notices(self, words: list[str]) -> Iterator[tuple]:
        """Licences named in a few words, such as ``under the MIT License or the GPL``, like ``matches``."""
        for intros, names in self.phrases:
            firsts = {intro[0] for intro in intros}
            for start in (i for i, word in enumerate(words) if word in firsts):
                at = _end(intros, words, start)
                while at and (end := _end(names, words, at)):
                    yield end - start, start, end, names[tuple(words[at:end])], tuple(words[start:end]), ()
                    start, at = end, _end(self.joins, words, end)

    def matches(self, words: list[str]) -> Iterator[tuple]:
        """``(matched words, start, end, licence, wording, differences)`` of blocks that resemble a longer wording."""
        present = set(words)
        for name, wording, distinct, masks, backwards in self.known:
            most = int(MOST_DIFFERENCES * len(wording))
            if len(distinct - present) > most:
                continue
            parts = [(0, len(words))]
            while parts:
                a, b = parts.pop()
                distance, end = best_match(masks, len(wording), words[a:b])
                if distance > most:
                    continue
                _, size = best_match(backwards, len(wording), words[a : a + end][::-1])
                start, end = a + end - size, a + end
                parts += [(a, start), (end, b)]
                same = SequenceMatcher(None, wording, words[start:end], autojunk=False).get_matching_blocks()
                kept = {i for m in same for i in range(m.a, m.a + m.size)}
                used = {i for m in same for i in range(start + m.b, start + m.b + m.size)}
                missing = [w for i, w in enumerate(wording) if i not in kept]
                added = [f"+{words[i]}" for i in range(min(used), max(used) + 1) if i not in used]
                differences = (*(f"-{w}" for w in missing), *added)
                yield len(kept), min(used), max(used) + 1, name, tuple(wording), differences

    @staticmethod
    def confirmed(wording: tuple[str, ...], differences: tuple[str, ...]) -> bool:
        """At most a tenth of the words may differ, and no number of the wording: that is another version."""
        other_version = any(d[0] == "-" and d[1].isdigit() for d in differences)
        return len(differences) <= MOST_DIFFERENCES * len(wording) and not other_version

    def notices(self, text: str) -> Iterator[tuple]:
        """Notices of a text in order; of blocks that share words the confirmed one that saves most bytes counts."""
        lines, text = text.split("\n"), _plain(text)
        words, starts = _words(text)
        cues = {max(bisect_right(starts, m.start()) - 1, 0) // self.reach for m in re.finditer(CUES, text)}
        found = set(self.short_notices(words))
        for window in sorted({k for cue in cues for k in (max(cue - 1, 0), cue)}):
            first = window * self.reach
            for matched, start, end, *rest in self.matches(words[first : first + 2 * self.reach]):
                found.add((matched, start + first, end + first, *rest))
        ranked = []
        for matched, start, end, name, wording, differences in found:
            saved, share = self.saved(words[start:end], wording)
            ranked.append((-saved, -matched, len(differences), start, end, name, wording, differences, share))
        taken, chosen = set(), []
        for *_, start, end, name, wording, differences, share in sorted(ranked):
            if taken.isdisjoint(range(start, end)) and self.confirmed(wording, differences):
                taken.update(range(start, end))
                chosen.append((start, end, name, share, differences))
        breaks = [m.start() for m in re.finditer("\n", text)]
        for start, end, name, share, differences in sorted(chosen):
            top, bottom = (bisect_right(breaks, starts[i]) for i in (start, end - 1))
            yield name, top, bottom - top + 1, share, list(differences), "\n".join(lines[top : bottom + 1])


def license_notices(docs: DataFrame) -> DataFrame:
    """Every licence notice: ``(doc_id, license, line, lines, saved, differences, block)``.

    ``line`` counts from 0; ``differences`` lists words missing from (``-``) or
    added to (``+``) the known wording, and is empty for an exact one.  Texts
    without a licence word are left out before any Python runs; NULL and empty
    texts have no notices.
    """
    kinds = StructType.fromDDL(RESULT)
    schema = StructType([docs.schema["doc_id"], *kinds])
    types = [pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.string()), pa.string()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LicenseScan()
        for batch in batches:
            found = [
                (i, *notice) for i, text in enumerate(batch.column(1)) for notice in known.notices(text.as_py())
            ]
            rows, *columns = zip(*found, strict=True) if found else [()] * (len(types) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64()))]
                + [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=schema.names,
            )

    return docs.select("doc_id", "text").where(F.col("text").rlike(CUES)).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return license_notices(read_named(spark, root, "documents"))
