"""Licence notices and inheritance on a made-up file tree."""

from __future__ import annotations

import pyarrow as pa
import pytest

from eventlens.llm import licences
from eventlens.llm.licences import file_licences

HEADER = """/* Copyright 2020 A. Nobody
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


@pytest.fixture(scope="module")
def own():
    find = licences._own(licences.TEMPLATES, licences.wordings(), licences.THRESHOLD)

    def licence(text):
        row = {"doc_id": 1, "path": "a", "text": text}
        return next(find(iter([pa.RecordBatch.from_pylist([row])]))).column("licence")[0].as_py()
    return licence


def test_whole_texts_are_told_apart(own):
    texts = {w.licence: w.text for w in licences.wordings()[:len(licences.TITLES)]}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE\n", "GNU AFFERO GENERAL PUBLIC LICENSE\n", 1) \
        .replace("29 June 2007", "19 November 2007", 1)
    assert {name: own(f"Copyright 2020 A. Nobody\n\n{text}") for name, text in texts.items()} == {n: n for n in texts}


def test_headers_and_notices_name_their_version(own):
    public = "General Public License"
    assert own(HEADER.format(public, 3)) == "GPL-3.0" and own(HEADER.format(public, 2)) == "GPL-2.0"
    assert own(HEADER.format(f"Lesser {public}", 3)) == "LGPL-3.0" and own(HEADER.format(f"Affero {public}", 3)) == "AGPL-3.0"
    said = "This work is licensed under the GNU {}."
    assert own(said.format(f"{public}, version 2")) == "GPL-2.0" and own(said.format(f"{public}, version 9")) is None
    assert own(said.format(f"Lesser {public}, version 3")) == "LGPL-3.0" and own(said.format(public)) is None
    assert own("Licensed under CC BY-NC 4.0.") == "CC-BY-NC-4.0" and own("Released under the ISC License.") == "ISC"


def test_notices_and_inheritance(spark):
    rows = [
        (1, "a/LICENSE", "Some project.\nReleased under the MIT License. More words follow here."),
        (2, "a/x/y/code.py", "no notice at all"),
        (3, "a/x/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (4, "a/x/own.py", "# Licensed under the Apache License, Version 2.0.\ncode " + "word " * 50_000),
        (5, "b/code.py", "You need a licence to drive a car in this country."),
        (6, "a/z.py", None), (7, None, "SPDX-License-Identifier: MIT"), (8, None, None), (9, "top.py", ""),
        (6, "a/z.py", None), (10, "a/xy/c.py", "none"), (11, "b/LICENSE", "nothing useful"),
    ]
    out = {r["doc_id"]: (r["licence"], r["source"]) for r in
           file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert out == {1: ("MIT", None), 2: ("GPL-3.0", "a/x"), 3: ("GPL-3.0", None), 4: ("Apache-2.0", None), 5: (None, None),
                   6: ("MIT", "a"), 7: ("MIT", None), 8: (None, None), 9: (None, None), 10: ("MIT", "a"), 11: (None, None)}
    empty = spark.createDataFrame([], "doc_id long, path string, text string")
    assert file_licences(empty).count() == 0
