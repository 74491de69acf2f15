"""Detection of licence notices by conditional compression.

A text that repeats a template's wording compresses far better once the
compressor knows the template.  Blocks around licence-like words are compressed
with each template as a raw dictionary; those that save anything are compared
word by word, and the one that covers most words with fewest differences counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices as their publishers word them; several wordings may name one licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. 4. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("LGPL-2.0-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0-only", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:'),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
]
#: The share of a template's words that must stand in order in the text, and of the text's words there that must be the template's.
AGREEMENT = 0.9

_CUE = re.compile(r"(?ai:licen[sc]|permission|redistribut|free software|public domain|waived all copyright)")
_TOKEN = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_BEFORE, _AFTER = 700, 900


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    found = list(_TOKEN.finditer(text))
    return [m[0].lower() for m in found], [m.span() for m in found]


class Matcher:
    """Compressors that each know one template, and the templates' words."""

    def __init__(self) -> None:
        known = (zstandard.ZstdCompressionDict(t.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, t in TEMPLATES)
        self._conditional = [zstandard.ZstdCompressor(level=3, dict_data=d) for d in known]
        self._plain = zstandard.ZstdCompressor(level=3)
        self._words = [_words(text)[0] for _, text in TEMPLATES]
        self._counts = [Counter(words) for words in self._words]

    def ranked(self, block: str) -> list[tuple[int, int]]:
        """Bytes saved by each template and its number, the largest saving first; those that save nothing are left out."""
        data = block.encode()
        alone = len(self._plain.compress(data))
        saved = [(alone - len(c.compress(data)), i) for i, c in enumerate(self._conditional)]
        return sorted((s for s in saved if s[0] > 0), key=lambda s: (-s[0], s[1]))

    def confirm(self, words: list[str], places: list[tuple[int, int]], number: int, cue: int) -> tuple[int, int, int, list[str]] | None:
        """How many more words agree than differ, the place of the template's wording around ``cue``, and the words that differ."""
        wanted = self._words[number]
        compared = SequenceMatcher(None, wanted, words, autojunk=False)
        longest = compared.find_longest_match()
        first = max(0, longest.b - longest.a - len(wanted) // 8)
        last = min(len(words), longest.b - longest.a + len(wanted) + len(wanted) // 8)
        compared.set_seq2(words[first:last])
        same = [m for m in compared.get_matching_blocks() if m.size]
        if not same:
            return None
        begin, end, equal = same[0].b, same[-1].b + same[-1].size, sum(m.size for m in same)
        start, stop = places[first + begin][0], places[first + end - 1][1]
        if equal < AGREEMENT * max(len(wanted), end - begin) or not start <= cue < stop:
            return None
        compared.set_seq2(words[first + begin : first + end])
        changes = [
            f"{' '.join(wanted[a:b])} > {' '.join(words[first + begin + c : first + begin + d])}"
            for kind, a, b, c, d in compared.get_opcodes() if kind != "equal"
        ]
        return 3 * equal - len(wanted) - (end - begin), start, stop, changes

    def notices(self, text: str) -> Iterator[dict]:
        """Every confirmed notice of a text, from left to right."""
        done = 0
        for cue in _CUE.finditer(text):
            if cue.start() < done:
                continue
            begin = max(done, cue.start() - _BEFORE)
            block = text[begin : cue.start() + _AFTER]
            words, places = _words(block)
            there, best = Counter(words), None
            for saved, number in self.ranked(block):
                wanted = self._words[number]
                if best and len(wanted) <= best[0][0] or (there & self._counts[number]).total() < AGREEMENT * len(wanted):
                    continue
                found = self.confirm(words, places, number, cue.start() - begin)
                if found and (not best or found[0] > best[0][0]):
                    best = found, saved, number
            if best:
                (_, start, stop, changes), saved, number = best
                done = begin + stop
                yield {"licence": TEMPLATES[number][0], "start": begin + start, "end": done, "saved": saved, "changes": changes}


def _notices(texts: pa.Array) -> pa.Array:
    matcher = Matcher()
    kind = pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.int32()), ("changes", pa.list_(pa.string()))])
    return pa.array([list(matcher.notices(t.as_py() or "")) for t in texts], pa.list_(kind))


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licences``: notices in each whole text as ``licence, start, end, saved, changes``.

    ``saved`` is what the template saved in bytes, ``changes`` lists the words
    that differ from it.  Nine words in ten must agree, so a short notice
    must agree in full.  A null text has no notices; each row keeps its own result,
    and a column named ``licences`` is replaced.
    """
    kind = "array<struct<licence:string,start:int,end:int,saved:int,changes:array<string>>>"
    return docs.withColumn("licences", F.arrow_udf(_notices, kind)(F.col(text)))
