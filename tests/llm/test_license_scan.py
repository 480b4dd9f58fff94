"""Licence notices in files and their inheritance by directory."""

from __future__ import annotations

from tagflow.llm.license_scan import TEXTS, scan_licenses

FILES = [
    ("LICENSE", "Released under the MIT License."),
    ("a/LICENSE.txt", "Some project\n\nLicensed under the Apache License, Version 2.0.\n"),
    ("a/b/code.py", "# licensed under CC BY-NC 4.0\nprint(1)"),
    ("a/b/other.py", "license to print the version"),
    ("a/b/c/deep.py", None), ("ab/x.py", ""), ("top.py", "under the apache trees " * 20_000),
    ("ab/x.py", ""), (None, "Released under the MIT License."),
] + [(f"many/{i}.txt", "plain words and nothing else of the kind") for i in range(200)]


def test_nearest_licence_file_covers_what_has_no_notice(spark):
    got = {r.path: (r.license, r.found_in) for r in scan_licenses(
        spark.createDataFrame(FILES, "path string, text string")).collect()}
    assert got.pop("many/7.txt") == ("MIT", "")
    assert {p: v for p, v in got.items() if not p.startswith("many")} == {
        "LICENSE": ("MIT", "file"), "a/LICENSE.txt": ("Apache-2.0", "file"),
        "a/b/code.py": ("CC-BY-NC-4.0", "file"), "a/b/other.py": ("Apache-2.0", "a"),
        "a/b/c/deep.py": ("Apache-2.0", "a"), "ab/x.py": ("MIT", ""), "top.py": ("MIT", "")}


def test_whole_texts_headers_and_spdx_lines(spark):
    full = {name: text for name, text in TEXTS if len(text) > 600}
    headers = {name: text for name, text in TEXTS if len(text) <= 600}
    holder = "Copyright (c) 2020 Some Person\n\n"  # made up for the test
    files = {f"{name}/LICENSE": (name, holder + text) for name, text in full.items()}
    files |= {f"{name}.c": (name, "/*\n * " + holder + text.replace(" the ", " the\n * ")
                            + "\n */\nint main() { return 0; }\n" * 40)
              for name, text in headers.items()}
    files |= {"MIT/deep/x.py": ("MIT", "x = 1"), "none.py": (None, "x = 1"),
              "s.py": ("MIT", "# SPDX-License-Identifier: MIT\nx = 1"),
              "two.rs": ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0\n"),
              "long.txt": ("MIT", "Many plain words stand here before it all: this small tool is "
                                  "released under the MIT License. Others follow it in this line.")}
    rows = [(path, text) for path, (_, text) in files.items()]
    rows += [(f"many/{i}.txt", "plain words and nothing else of the kind") for i in range(200)]
    got = {r.path: r.license for r in scan_licenses(
        spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: got[p] for p in files} == {p: name for p, (name, _) in files.items()}


def test_no_licence_and_no_files(spark):
    files = spark.createDataFrame([("x/y", "text")], "path string, text string")
    assert [tuple(r) for r in scan_licenses(files).collect()] == [("x/y", None, None, None)]
    assert scan_licenses(files.limit(0)).count() == 0
