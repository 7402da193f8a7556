"""Licences that documents state, by known sentences and rules over them.

The sentences of well-known licences and licence notices are looked up in a text, whatever
its case, line ends, punctuation and comment signs. A rule is a sequence of these; a document matches
it if it has them in this order. Rules with more sentences come first, and use theirs up,
so the long form of a licence isn't reported as its shorter relative too.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences of licences and notices, as published, by an identifier of ours. ``<name>`` stands
#: for one to ``NAME_WORDS`` words that differ from notice to notice.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-older-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of <name> may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl2-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl2-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3.",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-title": "Mozilla Public License Version 2.0",
    "epl-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "boost-line": "Distributed under the Boost Software License, Version 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0": "To the extent possible under law, <name> has waived all copyright and related or neighboring rights to <name>.",
    "mit-line": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "cc-by-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "reserved": "All rights reserved.",
}
#: Sequences of sentences and the licence (by its SPDX identifier, if it has one) they state.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-author"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache-header", "apache-comply"), "Apache-2.0"),
    (("gpl2-title", "gpl2-free"), "GPL-2.0-only"),
    (("gpl3-title", "gpl-free"), "GPL-3.0-only"),
    (("lgpl2-title", "lgpl2-free"), "LGPL-2.1-only"),
    (("agpl-title", "agpl-free"), "AGPL-3.0-only"),
    (("isc-grant",), "ISC"),
    (("isc-older-grant",), "ISC"),
    (("apache-title",), "Apache-2.0"),
    (("apache-line",), "Apache-2.0"),
    (("gpl-free",), "GPL-3.0-or-later"),
    (("gpl3-line",), "GPL-3.0-only"),
    (("gpl3-title",), "GPL-3.0-only"),
    (("gpl2-free",), "GPL-2.0-or-later"),
    (("gpl2-only",), "GPL-2.0-only"),
    (("gpl2-title",), "GPL-2.0-only"),
    (("lgpl2-free",), "LGPL-2.1-or-later"),
    (("lgpl2-title",), "LGPL-2.1-only"),
    (("lgpl3-free",), "LGPL-3.0-or-later"),
    (("lgpl3-title",), "LGPL-3.0-only"),
    (("agpl-free",), "AGPL-3.0-or-later"),
    (("agpl-title",), "AGPL-3.0-only"),
    (("mpl-header",), "MPL-2.0"),
    (("mpl-title",), "MPL-2.0"),
    (("epl-header",), "EPL-2.0"),
    (("boost-line",), "BSL-1.0"),
    (("zlib-grant",), "Zlib"),
    (("unlicense",), "Unlicense"),
    (("cc0",), "CC0-1.0"),
    (("mit-line",), "MIT"),
    (("mit-licensed",), "MIT"),
    (("cc-by-line",), "CC-BY-4.0"),
    (("cc-by-sa-line",), "CC-BY-SA-4.0"),
    (("cc-by-nc-line",), "CC-BY-NC-4.0"),
    (("cc-by-long",), "CC-BY-4.0"),
    (("cc-by-sa-long",), "CC-BY-SA-4.0"),
    (("cc-by-nc-long",), "CC-BY-NC-4.0"),
    (("reserved",), "all-rights-reserved"),
]
#: A licence can also be stated by its SPDX identifier alone.
for _licence in dict.fromkeys(licence for _, licence in RULES[:-1]):
    SENTENCES[f"spdx-{_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append(((f"spdx-{_licence}",), _licence))
#: Words that ``<name>`` stands for, at most.
NAME_WORDS = 25

#: Where a sentence can begin: at the start of a line, after comment signs and the like, or
#: after the end of another.
_BEGIN = r"(?:(?:\A|\n)(?:[^\w\n]|_)*+|(?<=[.:;!?])\s(?:[^\w\n.:;!?]|_)*+)"
#: What follows its last word: its end, or nothing more on the line.
_END = r"(?=[^\w\s]*[.:;!?](?:\s|\Z)|(?:[^\w\n]|_)*+(?:\n|\Z))"


def _words(sentence: str) -> list[str]:
    return re.findall(r"<name>|[^\W_]+", sentence)


def _pattern(sentence: str) -> str:
    """The words of a sentence with anything but letters and digits between them."""
    name = rf"[^\W_]++(?:[\W_]++[^\W_]++){{0,{NAME_WORDS - 1}}}?"
    return r"[\W_]++".join(name if word == "<name>" else word for word in _words(sentence))


#: Longer sentences first, as some begin like a shorter one.
_ORDER = sorted(SENTENCES, key=lambda name: -len(SENTENCES[name]))
_KNOWN = re.compile(_BEGIN + "(?:" + "|".join("(" + _pattern(SENTENCES[name]) + ")" for name in _ORDER) + ")" + _END, re.I)
#: The longest word of each sentence; a text without any of them has no known sentence.
_TELLING = re.compile("|".join(sorted({max(_words(text), key=len).lower() for text in SENTENCES.values()})), re.I)


def identifiers(text: str) -> list[str]:
    """Identifiers of the known sentences of a text in order. A sentence may run over several
    lines, also of a comment, or be a line of its own after text without an end."""
    if not _TELLING.search(text):
        return []
    return [_ORDER[match.lastindex - 1] for match in _KNOWN.finditer(text)]


def licences_of(names: list[str]) -> list[str]:
    """Licences that known sentences, by identifier in order, state: each once, in the order of
    the rules."""
    found = []
    for rule, licence in RULES:
        while True:
            at, used = -1, []
            for part in rule:
                at = names.index(part, at + 1) if part in names[at + 1 :] else -1
                if at < 0:
                    break
                used.append(at)
            if len(used) < len(rule):
                break
            names = [n for k, n in enumerate(names) if k not in used]
            found.append(licence)
    return list(dict.fromkeys(found))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and ``sentences`` (identifiers in order) for each row of ``docs``
    (doc_id, text); both lists are empty if the text is null or states no known licence."""

    @F.pandas_udf("licences array<string>, sentences array<string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        names = texts.map(identifiers)
        return pd.DataFrame({"licences": names.map(licences_of), "sentences": names})

    return docs.select("doc_id", run(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
