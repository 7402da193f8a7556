from __future__ import annotations

import textwrap

import pytest

from tillroll.llm import licenses
from tillroll.llm.licenses import RULES, SENTENCES, identifiers, scan


def licences_of(text: str) -> list[str]:
    return licenses.licences_of(identifiers(text))


def wrapped(*names: str) -> str:
    """Sentences as in a source file: comment signs, and lines of a few words."""
    words = " ".join(SENTENCES[n] for n in names).split()
    return "\n".join("# " + " ".join(words[k : k + 9]) for k in range(0, len(words), 9)).replace("# ", "", 1).replace("\n# ", "\n ")


def test_rules():
    bsd = ("bsd-grant", "bsd-source", "bsd-binary")
    assert licences_of(wrapped(*bsd)) == ["BSD-2-Clause"]
    assert licences_of(wrapped(*bsd, "bsd-names")) == ["BSD-3-Clause"]
    assert licences_of(wrapped(*reversed(bsd))) == []
    assert licences_of("Copyright someone.\n\n" + wrapped("mit-grant", "mit-notice") + "\nAll rights reserved.") == ["MIT", "all-rights-reserved"]


@pytest.mark.parametrize("width", [40, 72, 2000])
@pytest.mark.parametrize("begin, sign, end", [("", "", ""), ("/*\n", " * ", "\n */"), ("", "# ", ""), ("", "// ", ""), ("<!--\n", "", "\n-->")])
@pytest.mark.parametrize("rule, licence", RULES)
def test_wrapped_notices_in_comments(rule, licence, begin, sign, end, width):
    sentences = ["Copyright 2020 Someone", *(SENTENCES[name] for name in rule), "More text follows."]
    if licence.startswith("BSD"):
        notice = "\n".join(textwrap.fill(s if k < 2 else f"{k - 1}. {s}", width) for k, s in enumerate(sentences))
    else:
        paragraphs = " ".join(s if s[-1] in ".:;" else f"{s}\n" for s in sentences[1:]).split("\n")
        notice = sentences[0] + "\n\n" + "\n".join(textwrap.fill(p, width) for p in paragraphs)
    text = "import x\n" + begin + "\n".join((sign + line).rstrip() for line in notice.split("\n")) + end + "\nx.run()\n"
    assert licences_of(text) == [licence]


@pytest.mark.parametrize("names", ["the University nor the names of its contributors", "Some Company, Inc. nor the names of other contributors", "the copyright holder nor the names of its\n# contributors"])
def test_names_in_sentences(names):
    bsd = wrapped("bsd-grant", "bsd-source", "bsd-binary")
    assert licences_of(f"{bsd}\n{SENTENCES['bsd-names'].replace('<name>', names)}") == ["BSD-3-Clause"]
    assert licences_of(f"{bsd}\nNeither the name of {names} is known.") == ["BSD-2-Clause"]


def test_identifier_lines():
    assert licences_of("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;") == ["GPL-2.0-or-later"]
    assert licences_of("# SPDX-License-Identifier: GPL-2.0-only\n") == ["GPL-2.0-only"]
    assert licences_of("SPDX-License-Identifier: Unheard-Of") == []


def test_odd_texts_take_no_longer():
    assert licences_of("\n" * 300_000 + ". " * 300_000 + "# " * 300_000 + "licensed " * 100_000) == []


def test_notices_in_prose():
    assert licences_of("A line without an end\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0. More text.") == ["MIT", "CC-BY-NC-4.0"]
    assert licences_of("We talked about the MIT License. Nobody reserved all rights.") == []


def test_table(spark):
    docs = spark.createDataFrame([(1, SENTENCES["gpl3-line"].upper(), "x"), (1, None, None), (None, "", None), (2, "word " * 500_000 + "\nAll rights reserved.", None)], "doc_id long, text string, found string")
    assert sorted((str(r.doc_id), r.licences) for r in scan(docs).collect()) == [("1", []), ("1", ["GPL-3.0-only"]), ("2", ["all-rights-reserved"]), ("None", [])]
    assert scan(docs.limit(0)).collect() == []
