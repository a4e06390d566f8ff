"""Licence notices in wordings that the classifier didn't learn from."""

import pytest

from careroute.llm.licence_texts import LABELS, NAMES, STATEMENTS
from careroute.llm.licence_texts import NOTICES as NOTICE_TEXTS
from careroute.llm.licenses import STEMS, paragraph_notices, train

#: Made up for the test, in the style of readme files and file headers.
NOTICES = [
    ("Released under the GNU GPL v3.", "GPL"), ("Available under the Apache 2.0 license.", "Apache"), ("The code is MIT licensed.", "MIT"),
    ("This library is released under the ISC license, see below.", "ISC"), ("Everything here is available under the Eclipse Public License 2.0.", "EPL"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("SPDX-License-Identifier: CC-BY-ND-4.0", "CC-BY-ND"),
    ("Our plugin is distributed under the terms of the GNU Affero General Public License v3.", "AGPL"), ("# The Unlicense", "Unlicense"),
    ("All photos are licensed under CC BY-SA 3.0.", "CC-BY-SA"), ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL"),
    ("The text is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC"),
    ("This crate is released under the 3-clause BSD license.", "BSD"), ("License: MPL-2.0", "MPL"), ("GNU LESSER GENERAL PUBLIC LICENSE", "LGPL"),
    ("Docs are published under the CC0 1.0 licence.", "CC0"), ("Copyright 2019 Example Corp. All rights reserved.", "Proprietary"),
    ("The tool is free to use and licensed under the Mozilla Public License, version 2.0.", "MPL"), ("Apache License, Version 2.0", "Apache"),
    ("The slides are available under the Creative Commons Attribution-ShareAlike license.", "CC-BY-SA"),
]
OTHERS = [
    "The museum has a license to show the film.", "Her licence was renewed in March.", "Students at MIT need permission to use the lab.",
    "Who holds the copyright to this song?", "The Apache nation asked for permission to fish there.", "SPDX-License-Identifier: Zlib",
    "The bar is licensed until midnight.", "He wrote a book about the GPL and other licenses.", "Released under the Ruby license.",
    "Without permission, nobody may enter the building.", "Copyright 2021 the contributors", "The eclipse could be seen by the general public.",
]


def test_precision_and_recall_on_other_wordings():
    got = [{n["family"] for n in paragraph_notices(t, train(), 0.6)} for t, _ in NOTICES]
    right = sum(f in g for g, (_, f) in zip(got, NOTICES))
    reported = sum(map(len, got)) + sum(len(paragraph_notices(t, train(), 0.6)) for t in OTHERS)
    print(f"recall {right / len(NOTICES):.2f}, precision {right / reported:.2f}")
    assert right / len(NOTICES) >= 0.9
    assert right / reported >= 0.9


@pytest.mark.parametrize(("text", "want"), [
    ("Copyright (c) 1998, The Authors.\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
     "modification, are permitted provided that the following conditions\nare met:", {"BSD"}),
    ("Text before it. " * 40 + "Licensed under the MIT license. " + "Text after it. " * 40, {"MIT"}),
    ("// SPDX-License-Identifier: (MIT OR GPL-3.0-or-later) AND CC-BY-4.0", {"MIT", "GPL", "CC-BY"}),
])
def test_whole_texts(text, want):
    assert {n["family"] for n in paragraph_notices(text, train(), 0.6)} == want


def test_every_template_can_be_met():
    texts = [t for known in NOTICE_TEXTS.values() for t in known]
    texts += [s.format(n) for s in (*STATEMENTS, *LABELS) for names in NAMES.values() for n in names]
    assert [t for t in texts if not any(s in t.lower() for s in STEMS)] == []
