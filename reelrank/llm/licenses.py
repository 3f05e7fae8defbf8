"""Find licence notices in texts by patience alignment with known notices.

A text that mentions a licence is compared with each known notice around that mention.
Alignment starts from anchors: words that occur exactly once on either side. The longest
increasing run of anchors is kept, and the gaps between them are aligned in the same way,
where words repeated elsewhere may be unique. Coverage is the share of the notice's words
that found a partner, so a notice is recognised with words changed, added or left out.
The words that tell a licence from others, its name, variant and version, must all be there
with nothing between them.

Each text is scanned by itself in one pass, however long it is, and a notice is found as
often as it stands there. Null and empty texts have no findings, nor has an empty table.
A notice right behind a ``not`` is passed over. Of notices that overlap,
the one with most aligned words less those missing wins, then the one that comes first in
the list. Repeated rows yield repeated findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelrank.llm.batches import map_texts

COVERAGE = 0.8

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
       "that the following conditions are met")
BSD_CONDITIONS = (": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")

# Licence and the wording by which works name or grant it; braces hold the words that identify it.
NOTICES = [
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    *((f"{short}GPL-{version}", f"This program is free software: you can redistribute it and/or modify it under the terms of "
                                f"the {{GNU {kind}General Public License}} as published by the Free Software Foundation, either "
                                f"{{version {version.removesuffix('.0')}}} of the License, or (at your option) any later version.")
      for short, kind, version in (("", "", "2.0"), ("", "", "3.0"), ("L", "Lesser ", "2.1"), ("L", "Lesser ", "3.0"),
                                   ("A", "Affero ", "3.0"))),
    ("BSD", BSD),
    ("BSD-2-Clause", BSD + BSD_CONDITIONS),
    ("BSD-3-Clause", BSD + BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to {endorse or promote products derived from this software} without specific prior written permission."),
    ("ISC", ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", ISC + "."),
    ("Unlicense", "This is free and unencumbered software {released into the public domain}. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
                  "for any purpose, commercial or non-commercial, and by any means."),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights "
                "to this work."),
    # Headings of whole licence texts.
    ("MIT", "The {MIT License} (MIT)"), ("MIT", "{MIT License} Copyright (c)"), ("ISC", "{ISC License} Copyright (c)"),
    ("BSD-2-Clause", "{BSD 2-Clause License} Copyright (c)"), ("BSD-3-Clause", "{BSD 3-Clause License} Copyright (c)"),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    ("GPL-2.0", "{GNU General Public License Version 2}, June 1991"),
    ("GPL-3.0", "{GNU General Public License Version 3}, 29 June 2007"),
    ("LGPL-2.1", "{GNU Lesser General Public License Version 2.1}, February 1999"),
    ("LGPL-3.0", "{GNU Lesser General Public License Version 3}, 29 June 2007"),
    ("AGPL-3.0", "{GNU Affero General Public License Version 3}, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
]
GRANTS = ("Licensed", "Released", "This work is licensed")
NAMES = [
    ("BSD", "BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"), ("Zlib", "zlib License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-1.1", "Apache License, Version 1.1"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    # Without a version, the family is all that is known.
    ("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"), ("AGPL", "GNU Affero General Public License"),
    *((f"{short}-{version}", f"GNU {kind} Public License{sign} {version.removesuffix('.0')}")
      for short, kind, versions in (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Library General", ("2.0",)),
                                    ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",)))
      for version in versions for sign in (", version", "")),
]
SHORT_NAMES = [
    ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "Creative Commons Zero"), ("Unlicense", "Unlicense"),
    *((f"{short}-{version}", f"{prefix}{short}{sign}{version.removesuffix('.0')}")
      for short, versions in (("GPL", ("2.0", "3.0")), ("LGPL", ("2.1", "3.0")), ("AGPL", ("3.0",)))
      for version in versions for prefix in ("", "GNU ") for sign in (" v", "v", " version ")),
]
# Identifiers as files and package descriptions declare them.
DECLARED = ("MIT Apache-2.0 BSD-2-Clause BSD-3-Clause 0BSD ISC Zlib BSL-1.0 MPL-2.0 EPL-2.0 Unlicense CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 "
            "GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0").split()
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NOTICES += [(name, f"{verb} under the {{{title}}}.") for name, title in NAMES for verb in GRANTS]
NOTICES += [(f"CC-{short}-{version}", f"{verb} under {{{title} {version}}}.")
            for short, long in CREATIVE_COMMONS.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
            for title in (f"CC {short}", f"Creative Commons {long}") for verb in GRANTS]
NOTICES += [(name, f"{verb} under {{{title}}}.") for name, title in SHORT_NAMES for verb in GRANTS]
NOTICES += [(name, f"{{{tag}: {name}{more}}}") for name in DECLARED for tag in ("SPDX-License-Identifier", "License")
            for more in (("", "-only", "-or-later") if "GPL" in name else ("",))]
# A notice holds one of these words, and a text without any is passed over at once.
MENTIONS = ("licensed", "released", "license", "licence", "permission", "redistribution", "spdx-license-identifier", "waived")
NEGATED = re.compile(r"(?:\b(?:not|never|no longer)|n['’]t)(?:\s+\w+)?\s+$", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
VERSION = re.compile(r"^v?(\d+(?:\.[1-9]\d*)?)(?:\.0)?$")


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, increasing on both sides."""
    pairs, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        if not anchors:
            # Nothing is unique: words that open or close both sides still belong together.
            while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
                pairs.append((a0, b0))
                a0, b0 = a0 + 1, b0 + 1
            while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
                a1, b1 = a1 - 1, b1 - 1
                pairs.append((a1, b1))
            continue
        ends, last, before = [], [], {}
        for i, j in anchors:
            at = bisect_left(ends, j)
            ends[at:at + 1], last[at:at + 1] = [j], [(i, j)]
            before[i, j] = last[at - 1] if at else None
        chain, pair = [], last[-1]
        while pair:
            chain.append(pair)
            pair = before[pair]
        pairs += chain
        chain = [(a0 - 1, b0 - 1), *reversed(chain), (a1, b1)]
        waiting += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(chain, chain[1:]) if k > i + 1 and m > j + 1]
    return sorted(pairs)


def words_of(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Words in lower case, where version 3.0 is the same as 3 and v3, and their places."""
    found = list(WORD.finditer(text))
    return [VERSION.sub(r"\1", m[0].lower()) for m in found], [m.span() for m in found]


def read_notice(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Words of a notice, and from where to where its identifying words reach."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", text)):
        more = words_of(part)[0]
        if i % 2:
            phrases.append((len(words), len(words) + len(more)))
        words += more
    return words, phrases


def align_notice(notice: list[str], phrases: list[tuple[int, int]], words: list[str]) -> list[tuple[int, int]]:
    """``align`` around the identifying words; nothing if these are not all there, unbroken and in order."""
    pairs, a, b = [], 0, 0
    for first, last in phrases:
        size = last - first
        at = next((k for k in range(b, len(words) - size + 1) if words[k:k + size] == notice[first:last]), None)
        if at is None:
            return []
        pairs += [(a + i, b + j) for i, j in align(notice[a:first], words[b:at])]
        pairs += [(first + i, at + i) for i in range(size)]
        a, b = last, at + size
    return pairs + [(a + i, b + j) for i, j in align(notice[a:], words[b:])]


def find(text: str, notices: list[tuple[str, list[str], list[tuple[int, int]]]],
         coverage: float) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first character, end) of every notice in a text."""
    low = text.lower()
    if not any(word in low for word in MENTIONS):
        return []
    words, spans = words_of(text)
    findings, done = [], 0
    for at, word in enumerate(words):
        if word not in MENTIONS or at < done:
            continue
        best = None
        for name, notice, phrases in notices:
            if word not in notice:
                continue
            place, size = notice.index(word), len(notice)
            start = max(done, at - place - 2 - place // 4)
            pairs = align_notice(notice, phrases, words[start:at + size - place + 2 + size // 4])
            share = len(pairs) / size
            if share >= coverage and (best is None or 2 * len(pairs) - size > best[0]):
                best = 2 * len(pairs) - size, name, share, start + pairs[0][1], start + pairs[-1][1]
        if best:
            _, name, share, first, last = best
            start = spans[first][0]
            if not NEGATED.search(text, max(0, start - 40), start):
                findings.append((name, share, start, spans[last][1]))
            done = last + 1
    return findings


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str]] | None = None,
         coverage: float = COVERAGE) -> DataFrame:
    """One row per notice found: ``license``, ``coverage`` and its characters ``start`` to ``stop``."""
    out = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("license", T.StringType()),
                        T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()),
                        T.StructField("stop", T.LongType())])
    known = [(name, *read_notice(text)) for name, text in notices or NOTICES]

    def start():
        def run(slices):
            for keys, texts in slices:
                found = [(key, *f) for key, text in zip(keys, texts) for f in find(text, known, coverage)]
                yield {f.name: [row[i] for row in found] for i, f in enumerate(out)}
        return run

    return map_texts(docs, id_col, text_col, out, start)
