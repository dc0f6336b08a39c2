"""Licence scan: notices by TF-IDF cosine, then inheritance from directories.

Every line of every file, and every two lines in a row, are compared with short
licence notices as sparse TF-IDF vectors. Comments at the top of a file and whole
licence files are compared with standard headers and full licence texts. A file without a notice takes the licence of the nearest directory above
it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridezones.llm.rows import store

# Usual notices by SPDX id.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution 4.0 International License, CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
# Standard file headers; the full texts lie in the folder licence_texts.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have
        received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
HEADERS["LGPL-3.0"] = HEADERS["GPL-3.0"].replace("GNU General", "GNU Lesser General")
COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--)"
TERM = r"[^a-z0-9.]+|\.(?![a-z0-9])"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), TERM), lambda t: t != "")


def notice_terms() -> dict[str, dict[str, int]]:
    """Term counts of each notice."""
    out = {}
    for name, text in NOTICES.items():
        terms = [t for t in re.split(TERM, text.lower()) if t]
        out[name] = {t: terms.count(t) for t in terms}
    return out


def full_texts() -> dict[str, str]:
    """The full texts of licences by SPDX id."""
    folder = package_files("ridezones.llm").joinpath("licence_texts")
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


def long_vectors() -> tuple[list[tuple[str, int, str, float, float]], float]:
    """``(licence, template, term, idf, x)`` of headers and full texts as vectors of length one, and the highest term weight.

    Terms weigh more the fewer of these templates have them.
    """
    counts = [(name, Counter(t for t in re.split(TERM, text.lower()) if t)) for name, text in [*full_texts().items(), *HEADERS.items()]]
    met = Counter(t for _, terms in counts for t in terms)
    weight = {t: math.log((len(counts) + 1) / (n + 1)) + 1 for t, n in met.items()}
    rows = []
    for i, (name, terms) in enumerate(counts):
        length = math.sqrt(sum((n * weight[t]) ** 2 for t, n in terms.items()))
        rows += [(name, i, t, weight[t], n * weight[t] / length) for t, n in terms.items()]
    return rows, math.log(len(counts) + 1) + 1


def long_notices(files: DataFrame, path_col: str, text_col: str, least: float) -> DataFrame:
    """``(path, licence, score)``: the closest header or full text of licence files and of comments at the top of files."""
    rows, rarest = long_vectors()
    vectors = files.sparkSession.createDataFrame(rows, "licence string, template int, term string, idf double, x double")
    lines = F.split(text_col, "\n")
    plain = F.array_position(F.transform(lines, lambda x: x.rlike(COMMENT)), F.lit(False))
    top = F.array_join(F.when(plain > 0, F.slice(lines, F.lit(1), (plain - 1).cast("int"))).otherwise(lines), "\n")
    whole = F.regexp_extract(path_col, r"[^/]*$", 0).rlike(LICENCE_FILE)
    blocks = (files.where(F.col(text_col).rlike(r"(?i)licen[cs]e|permission|redistribut") & (whole | F.col(text_col).rlike(COMMENT)))
              .select(F.col(path_col).alias("path"), F.xxhash64(text_col).alias("key"), F.when(whole, F.col(text_col)).otherwise(top).alias("text"))
              .distinct())
    terms = (blocks.select("path", "key", F.explode(_terms(F.col("text"))).alias("term")).groupBy("path", "key", "term").agg(F.count("*").alias("n")))
    idf = vectors.select("term", "idf").distinct()
    lengths = (terms.join(F.broadcast(idf), "term", "left").groupBy("path", "key")
               .agg(F.sqrt(F.sum((F.col("n") * F.coalesce("idf", F.lit(rarest))) ** 2)).alias("length")))
    dots = (terms.join(F.broadcast(vectors), "term").groupBy("path", "key", "licence", "template")
            .agg(F.sum(F.col("n") * F.col("idf") * F.col("x")).alias("dot")))
    # Paths may be null here; such files have a notice like any other.
    near = dots.alias("d").join(lengths.alias("l"), F.col("d.path").eqNullSafe(F.col("l.path")) & (F.col("d.key") == F.col("l.key")))
    return near.select("d.path", "d.key", "licence", (F.col("dot") / F.col("length")).alias("score")).where(F.col("score") >= least)


def term_weights(files: DataFrame, text_col: str) -> tuple[dict[str, float], float]:
    """Inverse document frequencies of the notices' terms over all files, and the highest possible."""
    vocabulary = sorted({t for terms in notice_terms().values() for t in terms})
    known = F.array(*[F.lit(t) for t in vocabulary])
    rows = files.select(F.explode_outer(F.array_intersect(_terms(F.col(text_col)), known)).alias("term"))
    found = {r["term"]: r["n"] for r in rows.where("term is not null").groupBy("term").agg(F.count("*").alias("n")).collect()}
    n = files.count()
    return {t: math.log((n + 1) / (found.get(t, 0) + 1)) + 1 for t in vocabulary}, math.log(n + 1) + 1


def _anchors(weights: dict[str, float], least: float) -> list[str]:
    """The rarest notice terms without which no line can reach the cosine ``least``.

    A line that has none of them shares only the other terms with a notice, and its
    cosine is at most the share of the notice's length that they make up.
    """
    vectors = {name: {t: n * weights[t] for t, n in terms.items()} for name, terms in notice_terms().items()}
    chosen: set[str] = set()
    for term in sorted(weights, key=lambda t: (-weights[t], t)):
        rest = [sum(x * x for t, x in v.items() if t not in chosen) / sum(x * x for x in v.values()) for v in vectors.values()]
        if max(rest) < least * least:
            break
        chosen.add(term)
    return sorted(chosen)


def notices(files: DataFrame, path_col: str, text_col: str, least: float = 0.7) -> DataFrame:
    """``(path, key, licence, score)``: the closest notice of each file that has one; ``key`` is its text's hash."""
    weights, rarest = term_weights(files, text_col)
    vectors = {name: {t: n * weights[t] for t, n in terms.items()} for name, terms in notice_terms().items()}
    scale = {name: sum(x * x for x in v.values()) ** 0.5 for name, v in vectors.items()}
    anchors = rf"(?i)(?<![a-z0-9])(?:{'|'.join(re.escape(t) for t in _anchors(weights, least))})(?![a-z0-9])"
    # Notices may be wrapped, so every two lines in a row count as one line too.
    split = F.split(text_col, "\n")
    units = F.concat(split, F.zip_with(split, F.slice(split, F.lit(2), F.size(split)), lambda a, b: F.concat(a, F.lit(" "), b)))
    lines = (files.where(F.col(text_col).rlike(anchors))
             .select(F.col(path_col).alias("path"), F.xxhash64(text_col).alias("key"), F.posexplode(units).alias("line", "text"))
             .where(F.col("text").rlike(anchors)))
    terms = (lines.select("path", "key", "line", F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("path", "key", "line", "term").agg(F.count("*").alias("n")))

    def table(values: dict[str, float]) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    weighted = terms.withColumn("w", F.col("n") * F.coalesce(F.element_at(table(weights), F.col("term")), F.lit(rarest)))
    names = list(vectors)
    dots = [F.sum(F.col("w") * F.coalesce(F.element_at(table(vectors[name]), F.col("term")), F.lit(0.0))).alias(f"d{i}")
            for i, name in enumerate(names)]
    sums = weighted.groupBy("path", "key", "line").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"), *dots)
    best = F.array_max(F.array(*[F.struct((F.col(f"d{i}") / F.col("length") / scale[name]).alias("score"), F.lit(name).alias("licence"))
                                 for i, name in enumerate(names)]))
    long = long_notices(files, path_col, text_col, least).select("path", "key", F.struct("score", "licence").alias("best"))
    return (sums.select("path", "key", best.alias("best")).where(F.col("best.score") >= least).unionByName(long)
            .groupBy("path", "key").agg(F.max("best").alias("best")).select("path", "key", "best.licence", "best.score"))


def _folder(path: Column) -> Column:
    """The folder of a path, without a trailing slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text", carry: tuple[str, ...] = (),
         least: float = 0.7) -> DataFrame:
    """The licence of each file and where it comes from.

    Returns ``path_col``, the columns ``carry``, ``licence``, ``score`` (cosine of the
    file's own notice) and ``origin``: ``notice``, the path of the folder whose
    licence file applies, or null if no licence is known. Of several notices the
    closest counts, and of equal ones the last by name. Null texts have no notice,
    null paths inherit nothing, repeated rows get equal results, and an empty table
    gives no rows.
    """
    own = store(notices(files, path_col, text_col, least), "notices")
    # Licences per folder, then the nearest one above each folder that holds files.
    held = (own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
            .groupBy(_folder(F.col("path")).alias("above")).agg(F.max(F.struct("score", "licence")).alias("held")))
    folders = files.where(F.col(path_col).isNotNull()).select(_folder(F.col(path_col)).alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    nearest = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(held, "above")
               .groupBy("folder").agg(F.max_by(F.struct("above", "held.licence"), F.length("above")).alias("near")))
    names = [path_col, *carry]
    # A file is told by its path and text: paths may be null or shared.
    rows = files.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(names)], F.xxhash64(text_col).alias("_key"))
    return (rows.join(own, rows["_c0"].eqNullSafe(own["path"]) & (rows["_key"] == own["key"]), "left")
            .join(nearest, _folder(F.col("_c0")) == nearest["folder"], "left")
            .select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(names)],
                    F.coalesce(own["licence"], F.col("near.licence")).alias("licence"), own["score"].alias("score"),
                    F.when(own["licence"].isNotNull(), "notice").otherwise(F.col("near.above")).alias("origin")))
