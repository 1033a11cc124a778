"""Licence notices and their inheritance in a small made-up source tree."""

from importlib.metadata import distribution
from pathlib import Path

from marketlake.llm.licences import TEMPLATES, file_licences

MIT, APACHE, GPL = ("Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", TEMPLATES[7][1])


def test_own_and_inherited_licences(spark):
    rows = [
        (1, "a/LICENSE", f"Some project\n{MIT}"),
        (2, "a/x.py", "print(1)"),
        (3, "a/b/c/y.py", None),
        (4, "a/b/COPYING", GPL.upper()),
        (5, "a/b/z.py", f"# {APACHE}\ncode of the version"),
        (6, "d/e.py", "the license of this is under the public version of words"),
        (7, None, MIT),
        (8, None, "nothing"),
        (9, "ab/x.py", ""),
        (10, "LICENSE.txt", APACHE),
        (10, "LICENSE.txt", APACHE),
    ]
    found = file_licences(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, line string"))
    got = sorted((r.doc_id, r.licence, r.inherited_from) for r in found.collect())
    assert got == [
        (1, "MIT", None), (2, "MIT", "a"), (3, "GPL-3.0", "a/b"), (4, "GPL-3.0", None), (5, "Apache-2.0", None),
        (6, "Apache-2.0", ""), (7, "MIT", None), (8, None, None), (9, "Apache-2.0", ""),
        (10, "Apache-2.0", None), (10, "Apache-2.0", None),
    ]


def test_every_template_finds_itself(spark):
    rows = [(i, f"{i}.txt", f"text\n{notice}\nmore") for i, (_, notice) in enumerate(TEMPLATES)]
    found = file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.doc_id: r.licence for r in found.collect()} == {i: licence for i, (licence, _) in enumerate(TEMPLATES)}


def test_empty_table(spark):
    assert file_licences(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


GPL_HEADER = """# Tool is free software: you can redistribute it
# and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation, either
# version {} of the License, or (at your option) any later version.
import os"""


def test_usual_notices(spark):
    """Made-up files with notices as real projects write them."""
    expected = {
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "<!-- SPDX-License-Identifier: (MIT OR Apache-2.0) -->": "(MIT OR Apache-2.0)",
        "# SPDX-License-Identifier: MIT\nx\n# SPDX-License-Identifier: Apache-2.0\n# SPDX-License-Identifier: MIT": "MIT AND Apache-2.0",
        "# SPDX-License-Identifier: ISC\n# SPDX-License-Identifier: MIT OR Zlib": "ISC AND (MIT OR Zlib)",
        "# Tool\n\nMIT License\n": "MIT",
        "This project is licensed under the MIT License - see the LICENSE.md file for details": "MIT",
        GPL_HEADER.format("", 2): "GPL-2.0",
        GPL_HEADER.format("", 3): "GPL-3.0",
        GPL_HEADER.format("Lesser ", "2.1"): "LGPL-2.1",
        GPL_HEADER.format("Affero ", 3): "AGPL-3.0",
        "you may use this file under the License.": None,
        "License": None,
    }
    rows = [(i, f"{i}.c", text) for i, text in enumerate(expected)]
    found = file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {rows[r.doc_id][2]: r.licence for r in found.collect()} == expected


def test_installed_licence_files(spark):
    """Licence files as packages ship them, with names, years and line breaks of their own."""
    texts = {f.name: f.read_text() for f in distribution("packaging").files if f.name in ("LICENSE.APACHE", "LICENSE.BSD")}
    texts["LICENSE"] = next(f.read_text() for f in distribution("pytest").files if f.name == "LICENSE")
    rows = [(i, f"{i}/{name}", text) for i, (name, text) in enumerate(texts.items())]
    shared = Path("/usr/share/common-licenses")
    names = {"BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    present = [name for name in names if (shared / name).exists()]
    rows += [(100 + i, f"{name}/COPYING", f"Copyright 2020 A. Writer\n\n{(shared / name).read_text()}") for i, name in enumerate(present)]
    found = file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    got = {r.path: r.licence for r in found.collect()}
    kinds = {"LICENSE.APACHE": "Apache-2.0", "LICENSE.BSD": "BSD-2-Clause", "LICENSE": "MIT"}
    assert got == {path: kinds.get(path.split("/")[1]) or names[path.split("/")[0]] for _, path, _ in rows}
