"""Licences of files: from notices in their text, or from the nearest directory above.

A file that speaks of rights is compared with whole licence texts and standard
headers by the runs of three words they share; line breaks and comment marks do
not matter. If it holds none of them, each of its sentences on rights is
compared with notice templates by the cosine of sparse TF-IDF vectors. The best
match above a threshold is the file's own licence, provided that the file names
the same variant and version. A licence file speaks for its directory: a file without a
notice inherits from the nearest ancestor directory that has one, found by
joining each directory's ancestors with the licensed directories.

Defined results: a null text has no notice; a null path neither gives nor
inherits a licence; equally good templates go to the first name; if several
licence files share a directory, the best score decides, then the first name;
repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import stored

GNU = {"GPL-1.0": "", "GPL-2.0": "", "GPL-3.0": "", "LGPL-2.0": "Library ", "LGPL-2.1": "Lesser ", "LGPL-3.0": "Lesser ",
       "AGPL-3.0": "Affero "}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0"], "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"], "BSD-4-Clause": ["BSD 4-Clause License"], "ISC": ["ISC License"],
    "MIT": ["MIT License"], "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"], "CC0-1.0": ["CC0 1.0 Universal License"],
} | {name: [f"GNU {kind}General Public License, version {name.split('-')[1]}", name.replace("-", " version ")]
     for name, kind in GNU.items()}
TEMPLATES = {name: [f"SPDX-License-Identifier: {name}"] + [f"{verb} under the {full}." for full in names for verb in (
    "Licensed", "Released", "This work is licensed")] for name, names in NAMES.items()}
TEMPLATES |= {f"CC-{short}-{version}": [
    f"SPDX-License-Identifier: CC-{short}-{version}", f"Licensed under CC {short} {version}.",
    f"This work is licensed under a Creative Commons {full} {version} International License."]
    for short, full in CREATIVE_COMMONS.items() for version in ("3.0", "4.0")}
for _name in GNU:
    TEMPLATES[_name] += [f"SPDX-License-Identifier: {_name}-only", f"SPDX-License-Identifier: {_name}-or-later"]
TEMPLATES["MIT"].append("Permission is hereby granted, free of charge, to any person obtaining a copy of this software.")
"""Notices by which common licences are declared."""
VARIANTS = [
    ({"gnu", "gpl", "lgpl", "agpl"}, {"lesser": "lesser", "lgpl": "lesser", "librarygeneral": "library",
                                      "affero": "affero", "agpl": "affero"}),
    ({"cc", "creative"}, {"noncommercial": "nc", "nc": "nc", "sharealike": "sa", "sa": "sa", "noderivatives": "nd",
                          "noderivs": "nd", "nd": "nd"}),
]
"""Families of licences by their terms, and the terms that set a family's members apart."""


class Wording(NamedTuple):
    """A licence's text or header, and a pattern of the words that only this licence and version has."""

    licence: str
    text: str
    naming: str


TITLES = {
    "Apache-2.0": "apache license 2 january 2004", "CC0-1.0": "cc0 1 universal",
    "GPL-1.0": "gnu general public license 1 february 1989", "GPL-2.0": "gnu general public license 2 june 1991",
    "GPL-3.0": "gnu general public license 3 29 june 2007", "LGPL-2.0": "gnu librarygeneral public license 2 june 1991",
    "LGPL-2.1": "gnu lesser general public license 2.1 february 1999",
    "LGPL-3.0": "gnu lesser general public license 3 29 june 2007", "MPL-1.1": "mozilla public license 1.1",
    "MPL-2.0": "mozilla public license 2", "MIT": "permission is hereby granted free of charge",
    "ISC": "with or without fee is hereby granted", "BSD-2-Clause": "source and binary forms",
    "BSD-3-Clause": "endorse or promote products", "BSD-4-Clause": "all advertising materials mentioning",
}
"""Words of each whole text that its relatives lack, or that only longer relatives share."""


def wordings() -> list[Wording]:
    """Whole texts and standard headers of common licences."""
    folder = resources.files("eventlens.llm") / "licence_texts"
    texts = {name: (folder / f"{name}.txt").read_text("utf-8") for name in TITLES}
    found = [Wording(name, text, TITLES[name]) for name, text in texts.items()]
    # the Affero licence is the general one but for its title, preamble and one section
    found.append(Wording("AGPL-3.0", texts["GPL-3.0"], "gnu affero general public license 3 19 november 2007"))
    for name, kind in GNU.items():
        version = name.split("-")[1].removesuffix(".0")
        full = f"GNU {kind}General Public License"
        naming = f"{' '.join(_words(full))} (as published by the free software foundation )?(either )?{re.escape(version)} "
        start = "This program is free software; you can redistribute it and/or modify it under the terms of the"
        by = "as published by the Free Software Foundation"
        found += [Wording(name, f"{start} {full} {rest}", naming) for rest in (
            f"{by}; either version {version} of the License, or (at your option) any later version.",
            f"{by}; version {version} of the License.", f"version {version} {by}.")]
    found.append(Wording("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this "
                         "file except in compliance with the License. You may obtain a copy of the License at",
                         "apache license 2 "))
    found.append(Wording("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
                         "a copy of the MPL was not distributed with this file, You can obtain one at",
                         "mozilla public license 2 "))
    return found


LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
THRESHOLD = 0.8
RIGHTS = re.compile(r"licen[cs]e|permi(?:ssion|tted)|redistribut", re.IGNORECASE)
SENTENCE_END = re.compile(r"(?<=[.;!?])\s+|\n")


def _words(text: str) -> list[str]:
    """Words in lower case; versions are plain numbers without a final ``.0``, however they are written."""
    text = re.sub(r"v(?:ersion\b|\.)?\s*(?=\d)", " ", text.lower())
    text = re.sub(r"\b(non|share|no)-(?=commercial|alike|deriv)", r"\1", text)
    words = re.findall(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*", re.sub(r"\blibrary general\b", "librarygeneral", text))
    return [w.removesuffix(".0") for w in words]


def _terms(text: str) -> Counter:
    return Counter(_words(text))


class Texts:
    """Finds licence texts and headers in files by their runs of three words."""

    def __init__(self, known: list[Wording]) -> None:
        self.known = [(w.licence, re.compile(rf"\b{w.naming}")) for w in known]
        runs = [self._runs(_words(w.text)) for w in known]
        self.sizes = [len(r) for r in runs]
        self.holders: dict[tuple, list[int]] = {}
        for i, own in enumerate(runs):
            for run in own:
                self.holders.setdefault(run, []).append(i)

    @staticmethod
    def _runs(words: list[str]) -> set[tuple]:
        return set(zip(words, words[1:], words[2:]))

    def best(self, text: str, threshold: float) -> tuple[str | None, float]:
        """The licence with most words in ``text``, of those with this share of their runs in it."""
        words = _words(text)
        shared = Counter(i for run in {r for r in zip(words, words[1:], words[2:]) if r in self.holders}
                         for i in self.holders[run])
        likely = [(n, i) for i, n in shared.items() if n >= threshold * self.sizes[i]]
        joined = " ".join(words) + " " if likely else ""
        for n, i in sorted(likely, key=lambda found: (-found[0], found[1])):
            name, naming = self.known[i]
            if naming.search(joined):
                return name, n / self.sizes[i]
        return None, 0.0


class Notices:
    """TF-IDF vectors of all templates, by term."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        counted = [(name, _terms(text)) for name in sorted(templates) for text in templates[name]]
        uses = Counter(term for term, _ in {(term, name) for name, terms in counted for term in terms})
        self.rarity = {t: 1 + math.log((1 + len(templates)) / (1 + n)) for t, n in uses.items()}
        self.unknown = 1 + math.log(1 + len(templates))
        self.names = [name for name, _ in counted]
        self.versions = [{t for t in terms if t[0].isdigit()} for _, terms in counted]
        self.variants = [[(kinds, self._variant(terms, kinds)) for family, kinds in VARIANTS if family & terms.keys()]
                         for _, terms in counted]
        self.weights: dict[str, list[tuple[int, float]]] = {}
        for i, (_, terms) in enumerate(counted):
            for term, weight in self.vector(terms).items():
                self.weights.setdefault(term, []).append((i, weight))

    @staticmethod
    def _variant(terms: Counter, kinds: dict[str, str]) -> set[str]:
        return {kinds[t] for t in kinds.keys() & terms.keys()}

    def agrees(self, i: int, terms: Counter) -> bool:
        """Whether a sentence names the version and variant of template ``i``."""
        return self.versions[i] <= terms.keys() and all(self._variant(terms, k) == v for k, v in self.variants[i])

    def vector(self, terms: Counter) -> dict[str, float]:
        """A text's terms with their weights, of length 1."""
        weights = {t: n * self.rarity.get(t, self.unknown) for t, n in terms.items()}
        size = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / size for t, w in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence whose notice is most similar to any sentence of ``text``."""
        name, score = None, 0.0
        end = 0
        for mark in RIGHTS.finditer(text):
            if mark.start() < end:
                continue
            before = text.rfind("\n", end, mark.start()) + 1 or end
            for stop in SENTENCE_END.finditer(text, before, mark.start()):
                before = stop.end()
            stop = SENTENCE_END.search(text, mark.end())
            end = stop.end() if stop else len(text)
            near, terms = Counter(), _terms(text[before:end])
            for term, weight in self.vector(terms).items():
                for i, other in self.weights.get(term, ()):
                    near[i] += weight * other
            for i, cosine in sorted(near.items()):
                if cosine > score + 1e-12 and self.agrees(i, terms):
                    name, score = self.names[i], cosine
        return name, score


def _own(templates: dict[str, list[str]], known: list[Wording], threshold: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices, texts = Notices(templates), Texts(known)

        def licence(text: str) -> tuple[str | None, float]:
            if not RIGHTS.search(text):
                return None, 0.0
            whole = texts.best(text, threshold)
            return whole if whole[0] else notices.best(text)

        for batch in batches:
            found = [licence(text.as_py() or "") for text in batch.column("text")]
            sure = [(n, s) if s >= threshold else (None, None) for n, s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("path"), pa.array([n for n, _ in sure], pa.string()),
                 pa.array([s for _, s in sure], pa.float64())], ["doc_id", "path", "licence", "score"])
    return find


def file_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licence of each of ``files`` (doc_id, path, text).

    Returns ``licence`` (null if none), ``score`` of the text or notice it rests on,
    and ``source``: null for the file itself, else the directory inherited from.
    """
    own = stored(files.select("doc_id", "path", "text").mapInArrow(
        _own(templates, wordings(), threshold), "doc_id long, path string, licence string, score double")
        .withColumn("folder", F.regexp_replace("path", r"/?[^/]*$", "")), "licences-own")
    speaks = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    given = (own.where(speaks & F.col("licence").isNotNull()).groupBy(F.col("folder").alias("source"))
             .agg(F.min(F.struct((-F.col("score")).alias("order"), "licence")).alias("given")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = own.where("folder IS NOT NULL").select("folder").distinct() \
        .select("folder", F.explode(F.array_distinct(above)).alias("source"))
    nearest = (folders.join(given, "source").groupBy("folder")
               .agg(F.max_by(F.struct("source", "given"), F.length("source")).alias("from")))
    inherited = F.col("licence").isNull()
    return own.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("licence", "from.given.licence").alias("licence"),
        F.coalesce("score", -F.col("from.given.order")).alias("score"),
        F.when(inherited, F.col("from.source")).alias("source"))
