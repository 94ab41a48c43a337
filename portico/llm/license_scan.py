"""Licences of files, by likeness to known notices and by directory.

Whole files, their comments, paragraphs and lines that speak of a licence are
compared with standard texts and notices by the cosine of their sparse TF-IDF
vectors; an SPDX tag names its licence itself. A file without any of these takes
the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.llm.texts import text_key

# Usual short notices by SPDX licence identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "under the BSD 3-Clause License",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0, a Creative Commons Attribution License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version.", " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
    "You should have received a copy of the GNU {name} along with this program. If not, see "
    "<https://www.gnu.org/licenses/>.")
_GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
        "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
        "AGPL-3.0": ("Affero General Public License", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Headers that the licences themselves ask for, and other wordings in wide use.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("ISC", "Licensed under the ISC License"), ("MIT", "Licensed under the MIT License"),
    *[(key, "".join(_GNU_HEADER[:n]).format(name=name, version=version))
      for key, (name, version) in _GNU.items() for n in (2, 1)],
    *[(key, f"Licensed under the GNU {name}, version {version}") for key, (name, version) in _GNU.items()],
    *[(f"CC-{key}-4.0", f"Licensed under CC {key} 4.0") for key in _CREATIVE_COMMONS],
    *[(f"CC-{key}-4.0", f"Creative Commons {name} 4.0 International Public License")
      for key, name in _CREATIVE_COMMONS.items()],
]
NOTICE = r"(?i)licen[sc]e|copyright|permission (?:is hereby|to use)|redistribution and use|creative commons"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"
# Where a text is cut into pieces that may each be a notice: at the marks around a comment, at
# lines that are no comment, at empty lines and at every line.
CUTS = [r"/\*|\*/|<!--|-->|[\"']{3}", r"(?m)^(?![ \t]*(?:#|//|\*|--|;|%)).*$", r"\n\s*\n", r"\n"]
LICENSE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)(?:[.-].*)?$"
LEAST_COSINE = 0.6


@lru_cache(maxsize=1)
def standard_templates() -> tuple[tuple[str, str], ...]:
    """Licence and text of all short notices, headers and full licence texts."""
    files = sorted((f for f in resources.files("portico.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")),
                   key=lambda f: f.name)
    full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]
    grants = [(name, text.split("\n\n")[0]) for name, text in full if name in ("MIT", "ISC")]
    return (*TEMPLATES.items(), *HEADERS, *full, *grants)


def _terms(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def notice_pieces(text: Column) -> Column:
    """The text and all parts of it that speak of a licence, each once."""
    pieces = F.concat(F.array(text), *[F.split(text, cut) for cut in CUTS])
    return F.array_distinct(F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p.rlike(NOTICE)))


def match_templates(notices: DataFrame, templates: Iterable[tuple[str, str]], least: float = LEAST_COSINE) -> DataFrame:
    """``key``, ``license`` and ``cosine`` of the closest template for each distinct
    ``key`` of a ``notice`` that comes close enough; ties go to the first name."""
    spark = notices.sparkSession
    texts = [(i, *template) for i, template in enumerate(templates)]
    known = spark.createDataFrame(texts, "template int, license string, text string")
    known = (known.select("template", "license", F.explode(_terms("text")).alias("term"))
             .groupBy("template", "license", "term").count())
    weights = known.groupBy("term").agg(F.log((F.lit(len(texts)) + 1) / (F.count(F.lit(1)) + 1)).alias("idf"))
    rare = F.log(F.lit(len(texts) + 1.0))  # terms of no template weigh most
    weight = F.col("count") * (F.coalesce("idf", rare) + 1)
    own = known.join(weights, "term").withColumn("w", weight)
    norms = own.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    own = own.join(norms, "template").select("template", "license", "term", (F.col("w") / F.col("norm")).alias("w"))
    terms = (notices.dropDuplicates(["key"]).select("key", F.explode(_terms("notice")).alias("term"))
             .groupBy("key", "term").count().join(F.broadcast(weights), "term", "left").withColumn("v", weight))
    lengths = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("length"))
    return (terms.select("key", "term", "v").join(F.broadcast(own), "term")
            .groupBy("key", "template", "license").agg(F.sum(F.col("v") * F.col("w")).alias("dot"))
            .join(lengths, "key").withColumn("cosine", F.col("dot") / F.col("length")).where(F.col("cosine") >= least)
            .groupBy("key").agg(F.min_by("license", F.struct(-F.col("cosine"), "license")).alias("license"),
                                F.max("cosine").alias("cosine")))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text",
                  templates: Iterable[tuple[str, str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """``files`` with ``license``, ``cosine`` and ``found``.

    ``found`` is ``own`` for a notice in the file, ``inherited`` for the licence
    file of the nearest directory at or above it, else null like ``license``.
    The closest match of any part of a file counts, an SPDX tag before all others;
    without ``templates`` the standard ones are used. Several licence files in one
    directory: the first by path counts. A null path inherits nothing, a null text has no
    notice, repeated rows are judged alike. Columns of ``files`` with these names
    are replaced.
    """
    kept = [c for c in files.columns if c not in ("license", "cosine", "found")]
    value = F.coalesce(F.col(text), F.lit(""))
    tag = F.nullif(F.regexp_extract(value, SPDX_TAG, 1), F.lit(""))
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    rows = files.select(*kept, text_key(text).alias("_key"), tag.alias("_tag"), folder.alias("_folder"),
                        F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENSE_FILE).alias("_is_license"))
    pieces = (files.where(value.rlike(NOTICE) & tag.isNull())
              .select(text_key(text).alias("_key"), F.explode(notice_pieces(value)).alias("notice"))
              .select("_key", text_key("notice").alias("key"), "notice"))
    closest = match_templates(pieces, standard_templates() if templates is None else templates, least)
    matched = (pieces.select("_key", "key").distinct().join(closest, "key").groupBy("_key")
               .agg(F.min_by("license", F.struct(-F.col("cosine"), "license")).alias("_license"),
                    F.max("cosine").alias("_cosine")))
    owned = (rows.join(matched, "_key", "left").withColumn("license", F.coalesce("_tag", "_license"))
             .withColumn("cosine", F.when(F.col("_tag").isNotNull(), 1.0).otherwise(F.col("_cosine"))))
    granted = (owned.where("_is_license and license is not null").groupBy("_folder")
               .agg(F.min_by("license", F.struct(path, "license")).alias("granted")))
    parts = F.split("_folder", "/")
    above = (rows.where("_folder is not null").select("_folder").distinct()
             .select("_folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
             .select("_folder", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("above")))
    nearest = (above.join(granted.withColumnRenamed("_folder", "above"), "above").groupBy("_folder")
               .agg(F.max_by("granted", "depth").alias("granted")))
    return owned.join(nearest, "_folder", "left").select(
        *kept, F.coalesce("license", "granted").alias("license"), "cosine",
        F.when(F.col("license").isNotNull(), "own").when(F.col("granted").isNotNull(), "inherited").alias("found"))
