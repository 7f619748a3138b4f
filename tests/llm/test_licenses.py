"""Licences are found by their usual file headers, names and whole texts."""

import pytest

from tickwise.llm.license_templates import license_texts
from tickwise.llm.licenses import TEMPLATES, Templates

GNU_HEADER = """\
# Copyright (C) 2019 The Authors
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {0} Public License as published by
# the Free Software Foundation, either version {1} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {0} Public License for more details.
"""

HEADERS = {
    "Apache-2.0": """\
/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     https://www.apache.org/licenses/LICENSE-2.0
 */""",
    "MIT": "The MIT License (MIT)\n\nCopyright (c) 2015 The Authors",
    "BSD-2-Clause": "# SPDX-License-Identifier: BSD-2-Clause",
    "BSD-3-Clause": """\
 * Neither the name of the University nor the names of its contributors
 * may be used to endorse or promote products derived from this software
 * without specific prior written permission.""",
    "GPL-1.0": GNU_HEADER.format("General", "1"),
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "LGPL-2.0": GNU_HEADER.format("Library General", "2"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
    "MPL-2.0": """\
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-ND-4.0": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}


@pytest.fixture(scope="module")
def templates():
    return Templates(TEMPLATES, 0.8)


def names(found):
    return [name for name, _, _ in found]


@pytest.mark.parametrize("name", HEADERS)
def test_header_and_whole_text(templates, name):
    text = license_texts()[name]
    assert names(templates.scan(f"import os\n\n{HEADERS[name]}\n\nprint(os.name)")) == [name]
    assert names(templates.scan(f"Copyright (c) 2020 The Authors\n\n{text}")) == [name]


def test_spdx_lines_name_every_licence(templates):
    assert templates.scan("x = 1\n// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)") == [("GPL-2.0", 1.0, 1), ("MIT", 1.0, 1)]
    assert templates.scan("/* SPDX-License-Identifier: Zlib */") == []


def test_sentence_over_a_line_break_between_others(templates):
    text = ("Notes\n\nThe tables were made by hand over many years. This work is licensed under the GNU\n"
            "General Public License, version 3. Please send\ncorrections to the authors of the tables.")
    assert templates.scan(text) == [("GPL-3.0", 1.0, 2)]
    header = text.replace("\n", "\n# ").replace("years. This", "years.\n# This")
    assert templates.scan(header) == [("GPL-3.0", 1.0, 3)]


def test_older_header_on_one_line_keeps_its_version(templates):
    text = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
            "option) any later version.")
    assert names(templates.scan(text)) == ["GPL-2.0"]


def test_notice_without_full_stop_before_another_line(templates):
    assert names(templates.scan("See below. Licensed under the MIT License\nand other things to read")) == ["MIT"]
