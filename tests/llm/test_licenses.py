"""Licences of real licence files and headers, and how directories hand them on."""

from importlib import resources

import pytest

from driftwatch.llm import licenses

SCHEMA = "path string, text string"
TEXTS = {entry.name.removesuffix(".txt"): entry.read_text() for entry in resources.files("driftwatch.llm").joinpath("license_texts").iterdir()}
HOLDER = "Copyright (c) 2011-2024, The Example Project and its many contributors. All rights reserved.\n\n"

GNU_2 = """\
/*
 * example.c - made up for this test
 * Copyright (C) 2003 Example Author
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License along
 * with this program; if not, write to the Free Software Foundation, Inc.,
 * 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.
 */
int main(void) { return 0; }
"""
GNU_3 = GNU_2.replace("version 2", "version 3").replace("; if not, write to the Free Software Foundation, Inc.,\n * 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.", ".  If not, see <http://www.gnu.org/licenses/>.")
HEADERS = {
    "GPL-2.0": GNU_2,
    "GPL-3.0": GNU_3,
    "LGPL-2.1": GNU_2.replace("version 2", "version 2.1").replace("GNU General", "GNU Lesser General").replace("program", "library"),
    "LGPL-3.0": GNU_3.replace("GNU General", "GNU Lesser General"),
    "AGPL-3.0": GNU_3.replace("GNU General", "GNU Affero General"),
    "Apache-2.0": """\
#!/usr/bin/env python
# Copyright 2019 Example Inc. All Rights Reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.

import os
""",
    "MPL-2.0": """\
// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at http://mozilla.org/MPL/2.0/.
let x = 1;
""",
    "MIT": '"""A module.\n\n:copyright: (c) 2020 by Example.\n"""\n# SPDX-License-Identifier: MIT\nimport os\n',
    "ISC": "/*\n" + HOLDER + TEXTS["ISC"].partition("\n")[2] + "*/\nint x;\n",
    "BSD-2-Clause": "".join(f"-- {line}\n" for line in (HOLDER + TEXTS["BSD-2-Clause"]).splitlines()) + "select 1\n",
    "BSD-3-Clause": "".join(f"# {line}\n" for line in (HOLDER + TEXTS["BSD-3-Clause"]).splitlines()) + "x = 1\n",
}


def scanned(spark, files):
    return {row.path: row for row in licenses.scan_licenses(spark.createDataFrame(files, SCHEMA)).collect()}


def test_whole_licences_with_holders_in_any_layout(spark):
    files = []
    for name, text in TEXTS.items():
        unwrapped = "\n\n".join(" ".join(part.split()) for part in text.split("\n\n"))
        files += [(f"{name}/plain/LICENSE", text), (f"{name}/held/COPYING", HOLDER + text), (f"{name}/unwrapped/LICENSE.md", HOLDER + unwrapped)]
        files += [(f"{name}/untitled/LICENSE.txt", HOLDER + text.partition("\n\n")[2])] if name in ("MIT", "ISC") else []
    found = scanned(spark, files)
    assert {path: row.license for path, row in found.items()} == {path: path.split("/")[0] for path, _ in files}


def test_usual_headers(spark):
    found = scanned(spark, [(name, text) for name, text in HEADERS.items()])
    assert {name: row.license for name, row in found.items()} == {name: name for name in HEADERS}


@pytest.mark.parametrize("layout", ["{}", "Some prose about nothing, as long as it goes.\n{}\nMore of it."])
def test_single_statements(spark, layout):
    statements = {
        "This project is released under the MIT license.": "MIT",
        "License: GPLv3": "GPL-3.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Distributed under the GNU General Public License.": "GPL",
        "Copyright 2020 Example Ltd. All rights reserved.": "proprietary",
        "All rights reserved. Use is governed by a license.": None,
        "She lost her driving licence on the way home yesterday evening.": None,
    }
    found = scanned(spark, [(statement, layout.format(statement)) for statement in statements])
    assert {path: row.license for path, row in found.items()} == statements


def test_reserved_rights_with_other_terms_are_no_licence(spark):
    text = "# Copyright 2009 Example. All rights reserved.\n# Use of this source code is governed by the license that lies beside it.\n"
    found = scanned(spark, [("a/x.py", text), ("a/LICENSE", TEXTS["BSD-3-Clause"]), ("b/x.py", text)])
    assert (found["a/x.py"].license, found["a/x.py"].directory) == ("BSD-3-Clause", "a")
    assert found["b/x.py"].license is None


def test_licences_come_from_the_nearest_directory(spark):
    files = [
        ("lib/LICENSE", "The MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy"),
        ("lib/deep/COPYING", "GNU General Public License Version 3, 29 June 2007"),
        ("lib/a.py", "import os"), ("lib/deep/er/b.py", None), ("lib/deep/c.py", "# Licensed under the Apache License, Version 2.0"),
        ("other/d.py", "driving licence lost on the way home yesterday evening"), ("top.py", ""), (None, "The MIT License"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, SCHEMA)).collect()
    assert {row.path: (row.license, row.directory) for row in found} == {
        "lib/LICENSE": ("MIT", None), "lib/deep/COPYING": ("GPL-3.0", None), "lib/a.py": ("MIT", "lib"),
        "lib/deep/er/b.py": ("GPL-3.0", "lib/deep"), "lib/deep/c.py": ("Apache-2.0", None), "other/d.py": (None, None), "top.py": (None, None),
    }
    assert licenses.scan_licenses(spark.createDataFrame(files, SCHEMA).where("false")).count() == 0
