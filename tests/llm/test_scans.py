"""Page extraction and licence scan on made-up pages and texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tarmac.llm.licences import scan_licences
from tarmac.llm.main_text import BlockLabeller, main_text
from tarmac.llm.page_blocks import page_blocks
from tarmac.llm.sample_pages import sample_page
from tarmac.llm.secrets import scan_secrets

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><!-- x --><div class="ad">Buy  now</div>
<article><h1>Fish &amp; chips</h1><p>One <b>two</b>
three.<br><p>Caf&eacute; four five six.</p></article>
<div class="comments"><p>Nice post, thanks for it.</p></div><footer>&copy; Someone</footer></body>"""


def test_blocks_of_broken_markup():
    assert [b.text for b in page_blocks(PAGE)] == [
        "T", "Home", "News", "Buy now", "Fish & chips", "One two three.", "Café four five six.", "Nice post, thanks for it.", "© Someone",
    ]
    assert page_blocks("") == [] and [b.text for b in page_blocks("plain <b>text</b> &am")] == ["plain text &am"]
    assert page_blocks("<p>a<scr") [0].text == "a" and page_blocks("<script>never closed") == []


def test_labeller_on_unseen_pages():
    labeller, rng = BlockLabeller().fit(), np.random.default_rng(99)
    pages = [sample_page(rng) for _ in range(300)]
    found = np.concatenate(labeller.label([blocks for blocks, _ in pages]))
    assert np.mean(found == np.concatenate([labels for _, labels in pages])) > 0.98


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (1, "u", PAGE)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Fish & chips\nOne two three.\nCafé four five six."
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]


def test_licences(spark):
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore."),
        (2, "He lost his license under the apache tree.\nThe mit of version 2.0 is free."),
        (3, "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0."),
        (4, None),
    ]
    found = {r["doc_id"]: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["licences"], found[1]["first_line"]) == ("MIT", 1)
    assert (found[2]["licences"], found[4]["n_notices"]) == ("", 0)
    assert (found[3]["licences"], found[3]["n_notices"]) == ("Apache-2.0,CC-BY-NC", 2)


#: Usual notices as source files wrap them, with the family and first line of each.
WRAPPED = [
    ("BSD", 1, """/*-
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 */"""),
    ("LGPL", 2, """# frob - turns knobs
#
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""),
    ("Apache-2.0", 0, """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at"""),
    ("Apache-2.0", 1, """Some prose.
Licensed under the Apache
License, Version
2.0"""),
    ("GPL", 0, """dnl This program is free software: you can redistribute it and/or modify
dnl it under the terms of the GNU General Public License as published by
dnl the Free Software Foundation, either version 3 of the License, or
dnl (at your option) any later version."""),
    ("AGPL", 0, """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as
published by the Free Software Foundation."""),
    ("MIT", 0, """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction"""),
]


def test_wrapped_licences(spark):
    rows = [(i, text) for i, (_, _, text) in enumerate(WRAPPED)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["licences"], r["first_line"], r["n_notices"]) for r in found] == [(family, line, 1) for family, line, _ in WRAPPED]


def plain_secrets(text):
    """Base spans of a text by Python's own expressions, and opaque strings that overlap none."""
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    base = [(m.start(), n, m.end(), kind) for n, (kind, (pattern, group, least)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    opaque = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_=-]{16,}", text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    free = [(start, 3, end, "opaque") for start, end in opaque if not any(b[0] < end and start < b[2] for b in base)]
    write = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    return [sum(b[3] == kind for b in base) for kind in kinds], write(base), write(base + free)


def test_secrets_match_plain_expressions(spark):
    # Made-up credentials among made-up text; each document has an owner of its own.
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    parts = [
        lambda: draw("abc é\n", 9), lambda: f"{rng.choice(['password', 'API_KEY', 'token', 'Secret'])}{rng.choice(['=', ': ', chr(34) + ': ' + chr(34)])}{draw('aB3_', rng.randrange(12))} ",
        lambda: "AKIA" + draw("QX7", rng.randrange(10, 24)), lambda: draw("0af", rng.randrange(18, 40)), lambda: draw("xY+/", 52) + "9 ", lambda: " " + draw("hK4", 20) + " ", lambda: "😀",
    ]
    rows = [(i, "".join(rng.choice(parts)() for _ in range(rng.randrange(30))), f"s{i}") for i in range(300)] + [(300, None, None), (301, "", "s")]
    found = {r["doc_id"]: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_repositories=1).collect()}
    for i, text, _ in rows:
        counts, base, spans = plain_secrets(text or "")
        assert [found[i][f"n_{kind}"] for kind in ("assign", "access", "hex")] == counts
        assert found[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        copied = found[i]["n_copied"]
        assert found[i]["spans"] == spans or copied


def test_secrets_of_a_text_with_very_many(spark):
    # 100,000 made-up hex strings in one text.
    rng = random.Random(3)
    text = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(100_000))
    row = scan_secrets(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).first()
    assert row["n_hex"] == 100_000 and row["spans"].endswith(f"hex:{len(text) - 32}:{len(text)}")


#: Common SPDX identifiers and the family that each belongs to; the last ones belong to none that is known.
SPDX = {
    "MIT": "MIT", "Apache-2.0": "Apache-2.0", "BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD", "GPL-2.0-only": "GPL", "GPL-2.0+": "GPL",
    "GPL-3.0-or-later": "GPL", "LGPL-2.1-only": "LGPL", "LGPL-3.0-or-later": "LGPL", "AGPL-3.0-only": "AGPL", "MPL-2.0": "MPL-2.0", "ISC": "ISC",
    "EPL-2.0": "EPL", "Zlib": "Zlib", "BSL-1.0": "BSL-1.0", "Unlicense": "Unlicense", "CC0-1.0": "CC0", "CC-BY-4.0": "CC-BY", "CC-BY-SA-4.0": "CC-BY-SA",
    "CC-BY-NC-4.0": "CC-BY-NC", "CC-BY-ND-4.0": "CC-BY-ND", "CC-BY-NC-SA-4.0": "CC-BY-NC-SA", "CC-BY-NC-ND-4.0": "CC-BY-NC-ND",
    "MPL-1.1": "", "EUPL-1.2": "", "Artistic-2.0": "", "WTFPL": "", "0BSD": "", "OFL-1.1": "", "LicenseRef-scan": "", "GFDL-1.3-only": "",
}
SENTENCES = {
    "Licensed under CC BY-ND 4.0": "CC-BY-ND", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA", "Licensed under CC BY 4.0": "CC-BY",
    "This tool is not released under the MIT license.": "", "It is no longer licensed under the MIT license": "", "Released under the ISC license": "ISC",
}


def test_licences_named_by_identifier_or_sentence(spark):
    wanted = {f"// SPDX-License-Identifier: {name}": family for name, family in SPDX.items()} | SENTENCES
    rows = [(i, f"Made-up header\n\n{text}\n") for i, text in enumerate(wanted)]
    found = {r["doc_id"]: r["licences"] for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {text: found[i] for i, text in enumerate(wanted)} == wanted
