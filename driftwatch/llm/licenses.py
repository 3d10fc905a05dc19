"""Licences of files: headers and licence files by TF-IDF cosine to templates, then inheritance.

Templates are whole public licence texts (``license_texts``), the usual headers, and short
statements that name a licence. A file is read in three ways: whole, if it is a licence file;
by blocks, such as a comment or a paragraph; and by lines. Where several fit, the largest part
counts, so "All rights reserved" above a licence changes nothing. A file without a licence of
its own has that of the nearest directory above it that has a licence file.

Words weigh by how few of the templates' licences use them, so a file's licence doesn't depend
on the other files of a scan. DataFrame functions only.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import materialize

#: How statements name each licence. BSD, GPL and LGPL stand for notices that don't say which one.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 License", "Apache License Version 2.0, January 2004"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD": ("BSD License", "BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "GPL": ("GNU General Public License", "GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPL version 2", "GPLv2", "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPL version 3", "GPLv3", "GNU General Public License Version 3, 29 June 2007"),
    "LGPL": ("GNU Lesser General Public License", "LGPL"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPL version 2.1", "LGPLv2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPL version 3", "LGPLv3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPL version 3", "AGPLv3", "GNU Affero General Public License Version 3, 19 November 2007"),
    "GFDL-1.3": ("GNU Free Documentation License",),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "MPL-1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL-2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "Unlicense": ("Unlicense",),
}
STATEMENTS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is distributed under the terms of the {}",
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: {}-only",
    "SPDX-License-Identifier: {}-or-later",
)

#: Licences whose headers follow the GNU form: name and version.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
GNU_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.
You should have received a copy of the {name} along with this program. """
GNU_ENDINGS = (
    "If not, see <https://www.gnu.org/licenses/>.",
    "If not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)
#: Usual headers of other licences.
HEADERS = {
    "Apache-2.0": """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "MPL-2.0": """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
#: The licence of files that reserve all rights and grant none.
RESERVED = "proprietary"
#: What the AGPL adds to the text of the GPL, version 3, besides its name.
NETWORK_USE = """
Notwithstanding any other provision of this License, if you modify the Program, your modified version
must prominently offer all users interacting with it remotely through a computer network an opportunity
to receive the Corresponding Source of your version by providing access to the Corresponding Source from
a network server at no charge, through some standard or customary means of facilitating copying of
software."""

#: Words one of which every template has; parts of a file without any are no notices.
NOTICE = r"(?i)licen[sc]e|permission|redistribution|rights reserved|public domain|CC0"
#: Words of those who grant something or say where to look.
TERMS = r"(?i)licen[sc]e|permission|redistribution"
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying)([.-].*)?$"
LEAST_COSINE = 0.6

#: Where blocks end: at lines that are no comments, at the marks around comments, at empty lines.
CODE_LINE = r"(?m)^(?![ \t]*(?:#|//|/?\*|--|;|%)).*$"
COMMENT_MARK = r"/\*|\*/|\"\"\"|'''|<!--|-->"
EMPTY_LINE = r"\n[ \t\r]*\n"
#: Blocks with longer lines than this are running text, not wrapped notices; their lines count singly.
LONG_LINE = r"(?m)^[^\n]{300}"

#: Who holds the rights since when: differs from file to file and says nothing about the licence.
HOLDER = r"copyright[^\n]{0,40}?[0-9]{4}[^\n]*?(?=all rights|licen[sc]e|released|distributed|permission|\n|$)"
VERSION = r"\b(?:version|v\.?)[\s,]{0,9}([0-9]+(?:\.[1-9])?)(?:\.0)?(?![0-9])"


def words(text: Column) -> Column:
    """Small-letter words and numbers; "version 2.0", "v. 2" and the like are the one word v2."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), HOLDER, " "), VERSION, " v$1 ")
    return F.regexp_extract_all(plain, F.lit(r"v?[0-9]+(?:\.[0-9]+)*|\p{L}+"), F.lit(0))


def templates() -> list[tuple[str, str]]:
    """Licence and text of every template."""
    texts = {entry.name.removesuffix(".txt"): entry.read_text(encoding="utf-8")
             for entry in resources.files("driftwatch.llm").joinpath("license_texts").iterdir()}
    affero = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    found = [*texts.items(), ("AGPL-3.0", affero + NETWORK_USE), *HEADERS.items(), (RESERVED, "All rights reserved")]
    found += [(licence, form.format(name)) for licence, names in NAMES.items() for name in names for form in STATEMENTS]
    found += [(licence, GNU_HEADER.format(name=name, version=version) + end) for licence, (name, version) in GNU.items() for end in GNU_ENDINGS]
    return found


def _counted(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``word`` and ``tf`` of each text; repeated words count by the logarithm."""
    spread = texts.select(*keys, F.explode(words(F.col("text"))).alias("word"))
    return spread.groupBy(*keys, "word").agg((F.log(F.count("*")) + 1).alias("tf"))


def template_words(spark: SparkSession) -> tuple[DataFrame, float]:
    """For each ``word`` its ``idf`` and the unit vectors' values (``uses``); the weight of other words.

    The table depends on the templates alone, so it is always small.
    """
    known = templates()
    rows = [(number, licence, text) for number, (licence, text) in enumerate(known)]
    terms = _counted(spark.createDataFrame(rows, "template int, license string, text string"), "template", "license")
    most = len({licence for licence, _ in known}) + 1
    idf = terms.groupBy("word").agg(F.log(F.lit(most) / F.count_distinct("license")).alias("idf"))
    weighted = terms.join(idf, "word").withColumn("value", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    use = F.struct("template", "license", (F.col("value") / F.col("norm")).alias("value"))
    return weighted.join(norms, "template").groupBy("word", "idf").agg(F.collect_list(use).alias("uses")), F.log(F.lit(most))


def match_texts(texts: DataFrame) -> DataFrame:
    """``digest``, ``license`` and ``score`` of each distinct text (``digest``, ``text``) close to a template.

    Texts below ``LEAST_COSINE`` to all templates give no row. Ties go to the first licence by name.
    """
    known, other = template_words(texts.sparkSession)
    # Texts are dealt out by digest once; counting words and adding products need no further shuffle.
    terms = _counted(texts.groupBy("digest").agg(F.first("text").alias("text")), "digest").join(F.broadcast(known), "word", "left")
    value = F.col("tf") * F.coalesce("idf", other)
    # Each word adds to the product with every template that has it, and once, without one, to the text's own length.
    own = F.array(F.struct(F.lit(None).cast("int").alias("template"), F.lit(None).cast("string").alias("license"), value.alias("value")))
    spread = terms.select("digest", value.alias("own"), F.explode(F.concat(own, F.coalesce("uses", F.array()))).alias("use"))
    products = spread.groupBy("digest", "use.template", "use.license").agg(F.sum(F.col("own") * F.col("use.value")).alias("product"))
    named = F.col("template").isNotNull()
    best = products.groupBy("digest").agg(
        F.min(F.when(named, F.struct((-F.round("product", 9)).alias("away"), "license"))).alias("best"),
        F.sqrt(F.max(F.when(~named, F.col("product")))).alias("norm"),
    )
    scored = best.select("digest", "best.license", F.round(-F.col("best.away") / F.col("norm"), 9).alias("score"))
    return scored.where(F.col("score") >= LEAST_COSINE)


def notice_parts(text: Column, licence_file: Column) -> Column:
    """Parts of a file that may hold a licence: structs of ``size`` (0 whole, 1 block, 2 line) and ``text``."""

    def sized(size: int, parts: Column) -> Column:
        return F.transform(F.array_distinct(F.filter(parts, lambda part: part.rlike(NOTICE))), lambda part: F.struct(F.lit(size).alias("size"), part.alias("text")))

    comments = F.split(text, CODE_LINE)
    wrapped = F.filter(F.concat(F.split(text, COMMENT_MARK), F.split(text, EMPTY_LINE)), lambda part: ~part.rlike(LONG_LINE))
    blocks = F.filter(F.transform(F.concat(comments, wrapped), F.trim), lambda part: F.contains(part, F.lit("\n")))
    lines = F.transform(F.split(text, r"\R"), F.trim)
    whole = F.when(licence_file, F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.concat(sized(0, whole), sized(1, blocks), sized(2, lines))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: ``path``, ``license``, ``score``, ``directory``.

    ``files`` has paths with ``/`` between directories. ``directory`` is null where the notice
    is the file's own, else the directory that the licence comes from (empty for the top). Of
    several notices the largest part counts, then the one that fits best, then the first licence
    by name; a file that bundles many licences so has one of them. Files without any licence have
    nulls. Rows that repeat a path are one file; rows without a path are left out. Null texts
    have no notice.
    """
    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text")).where("path is not null")
    paths = materialize(rows.select("path").distinct().withColumn("home", _parent(F.col("path"))))
    parts = notice_parts(F.col("text"), _is_licence_file(F.col("path")))
    spread = rows.where(F.col("text").rlike(NOTICE)).select("path", F.explode(parts).alias("part")).select("path", "part.*")
    notices = materialize(spread.withColumn("digest", F.unhex(F.sha2("text", 256))))
    named = match_texts(notices.select("digest", "text"))
    # The largest part that fits counts; a mere reservation of rights only if nothing else speaks of a licence.
    reserved = F.col("license") == RESERVED
    fit = F.struct(F.when(reserved, 3).otherwise(F.col("size")).alias("size"), (-F.col("score")).alias("away"), "license")
    told = notices.select("path", "size", F.col("text").rlike(TERMS).alias("terms"), "digest").join(named, "digest", "left")
    own = told.groupBy("path").agg(
        F.min(F.when(F.col("license").isNotNull(), fit)).alias("best"),
        F.max(F.col("terms") & (F.col("license").isNull() | reserved)).alias("unclear"),
    )
    own = own.where((F.col("best.license") != RESERVED) | ~F.col("unclear"))
    own = materialize(own.select("path", "best.license", (-F.col("best.away")).alias("score")))

    # Directories, not files, look upwards: a directory with very many files does so once.
    granted = own.where(_is_licence_file(F.col("path"))).groupBy(_parent(F.col("path")).alias("directory")).agg(F.min(F.struct((-F.col("score")).alias("away"), "license")).alias("grant"))
    homes = paths.select("home").distinct()
    parts = F.split("home", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    upwards = homes.select("home", F.explode(F.array_distinct(above)).alias("directory")).join(granted, "directory")
    nearest = upwards.groupBy("home").agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "grant")).alias("near"))
    joined = paths.join(own, "path", "left").join(nearest, "home", "left")
    inherits = F.col("license").isNull()
    return joined.select(
        "path",
        F.coalesce("license", "near.grant.license").alias("license"),
        F.coalesce("score", -F.col("near.grant.away")).alias("score"),
        F.when(inherits, F.col("near.directory")).alias("directory"),
    )


def _is_licence_file(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE)


def _parent(path: Column) -> Column:
    return F.when(F.contains(path, F.lit("/")), F.regexp_replace(path, "/[^/]*$", "")).otherwise("")
