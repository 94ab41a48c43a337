"""Licence detection on the standard texts, headers and tags."""

from __future__ import annotations

import textwrap

from portico.llm import license_scan


def test_standard_license_texts_are_known(spark):
    full = {name: text for name, text in license_scan.standard_templates() if "\n\n" in text}
    apache, gpl = (next(text for name, text in license_scan.HEADERS if name == key) for key in ("Apache-2.0", "GPL-3.0"))

    def comment(text: str, mark: str = "# ") -> str:
        return "".join(f"{mark}{line}\n" for line in textwrap.wrap(text, 70))
    owner = "Copyright (c) 2021 A. Person\n"  # made up for the test
    files = {f"{name}/LICENSE": (owner + "\n" + text, name) for name, text in full.items()} | {
        "a.py": (f"#!/bin/sh\n# {owner}#\n{comment(apache)}\nimport os\n" + "x = os.getcwd()\n" * 200, "Apache-2.0"),
        "b.c": (f"/*\n * {owner} *\n{comment(gpl, ' * ')} */\nint main() {{}}\n", "GPL-3.0"),
        "c.c": (f"/* {owner}\n{full['BSD-2-Clause']}*/\n" + "int x;\n" * 200, "BSD-2-Clause"),
        "d.py": ("# SPDX-License-Identifier: MIT\nx = 1\n", "MIT"),
        "e.rs": ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        "f.py": (f"# {owner}# Released under the MIT License.\n", "MIT"),
        "g.md": ("Creative Commons Attribution-ShareAlike 4.0 International", "CC-BY-SA-4.0"),
        "h.py": (f"# {owner}# All rights reserved.\n", None), "i.md": ("A driving license is needed to drive.", None)}
    found = license_scan.scan_licenses(spark.createDataFrame(
        [(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {path: name for path, (_, name) in files.items()}
