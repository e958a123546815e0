"""Licences of files: statements matched to known wordings, then inherited from the nearest directory."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import settle

#: Usual statements of each licence, one line each.
STATEMENTS = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    "Apache-1.1": ("The Apache Software License, Version 1.1", "Licensed under the Apache Software License, Version 1.1"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    "ISC": ("ISC License", "Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    **{f"{short}-{n}.{minor}": (
        f"This work is licensed under the GNU {name} General Public License, version {n}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"General Public License as published by the Free Software Foundation, either version {n} of the License",
        f"GNU {name} GENERAL PUBLIC LICENSE Version {n}")
       for short, name, n, minor in (("GPL", "", 2, 0), ("GPL", "", 3, 0), ("LGPL", "Lesser", 2, 1), ("LGPL", "Lesser", 3, 0), ("AGPL", "Affero", 3, 0))},
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"),
    **{f"CC-{short.replace(' ', '-')}-4.0": (f"Licensed under CC {short} 4.0",
                                             f"This work is licensed under a Creative Commons {name} 4.0 International License")
       for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}
#: What a text must say, and must not, to state a licence that is worded like others.
_NC, _SA, _ND = r"\bnc\b|non-?commercial", r"\bsa\b|share-?alike", r"\bnd\b|no-?deriv"
_VERSION = r"(?:version|v\.?|gpl|agpl|lgpl|mpl|license,?)[\s(-]*"
TELLS = {
    "Apache-2.0": ("apache", r"version 1\b"), "Apache-1.1": (r"apache.*\b1\.1", "$^"), "ISC": (r"\bisc\b|with or without fee", "$^"),
    "MIT": (r"\bmit\b|free of charge", "$^"), "BSD-3-Clause": (r"\bbsd|redistribution", "$^"), "BSD-2-Clause": ("redistribution", "neither the name"),
    "GPL-2.0": (_VERSION + r"2\b", "lesser|library|affero"), "GPL-3.0": (_VERSION + r"3\b", "lesser|library|affero"),
    "LGPL-2.1": ("(?:lesser|library).*" + _VERSION + r"2\b", "affero"), "LGPL-3.0": ("(?:lesser|library).*" + _VERSION + r"3\b", "affero"),
    "AGPL-3.0": ("affero", "$^"), "MPL-2.0": (r"mozilla.*\b2\.0", "$^"), "MPL-1.1": (r"mozilla.*\b1\.1", "$^"),
    "CC-BY-4.0": (r"\b4\.0", f"{_NC}|{_SA}|{_ND}"), "CC-BY-SA-4.0": (rf"(?:{_SA}).*\b4\.0", f"{_NC}|{_ND}"),
    "CC-BY-ND-4.0": (rf"(?:{_ND}).*\b4\.0", f"{_NC}|{_SA}"), "CC-BY-NC-4.0": (rf"(?:{_NC}).*\b4\.0", f"{_SA}|{_ND}"),
    "CC-BY-NC-SA-4.0": (rf"(?:{_NC}).*(?:{_SA}).*\b4\.0", _ND), "CC-BY-NC-ND-4.0": (rf"(?:{_NC}).*(?:{_ND}).*\b4\.0", _SA),
}
#: A declared identifier or expression of identifiers, up to the end of its line or comment.
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]*[A-Za-z0-9.+)])"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
            "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
            "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
            "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
            "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
            "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
#: Whole texts of the short licences, for whole licence files and headers.
TEXTS = {
    "BSD-2-Clause": _BSD + _BSD_END,
    "BSD-3-Clause": _BSD + _BSD_NAMES + _BSD_END,
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
           "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
           "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
           "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
           "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
           "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
}
#: Every known wording has one of these, also where a comment wraps it.
ANCHOR = r"(?i)licen[cs]|spdx|permission\W+(is\W+hereby|to\W+use)|redistribution\W+and\W+use|free\W+software"
#: What opens a line of a comment.
_MARK = r"[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)"
_TERM = "[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][a-z0-9]+)*$"
_NOTICE = r"(?i)(^|/)notice([.-][a-z0-9]+)*$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _wordings() -> list[tuple[str, bool, str]]:
    """Licence, whether the wording is the whole text, and the wording."""
    return [(name, False, line) for name, lines in STATEMENTS.items() for line in lines] + [
        (name, True, text) for name, text in TEXTS.items()]


def _said(path: Column, text: Column) -> Column:
    """What a file says, as structs of ``whole`` and ``said``.

    Parts are its lines, and its sentences without line breaks and comment
    marks.  The whole is the text of a licence file, or the comment that
    opens any other file.
    """
    lines = F.split(text, "\r?\n")
    code = F.array_position(F.transform(lines, lambda l: l.rlike(rf"^(?:{_MARK}|\s*$)")), False).cast("int")
    header = F.when(text.rlike(r"^\s*/\*"), F.substring_index(text, "*/", 1)).when(code == 0, text).otherwise(
        F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0))), "\n"))
    bare = F.regexp_replace(text, rf"(?m)^{_MARK}[ \t]*", "")
    # Copyright lines have no full stop and belong to no sentence.
    bare = F.regexp_replace(bare, r"(?im)^[ \t]*(?:copyright|\(c\)|all rights reserved).*$", "\n\n")
    sentences = F.split(bare, r"\r?\n[ \t]*\r?\n|(?<=[.:])\s+(?=[A-Z])")
    parts = F.array_distinct(F.concat(lines, sentences))
    whole = F.when(F.coalesce(path.rlike(LICENSE_FILE), F.lit(False)), text).otherwise(header)
    return F.concat(F.transform(parts, lambda s: F.struct(F.lit(False).alias("whole"), s.alias("said"))),
                    F.array(F.struct(F.lit(True).alias("whole"), whole.alias("said"))))


def term_weights(texts: Column, files: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequency of the statements' terms over all ``files``, and that of a term never seen."""
    known = sorted({t for _, _, said in _wordings() for t in re.findall(_TERM, said.lower())})
    own = F.array_intersect(F.array_distinct(_terms(F.coalesce(texts, F.lit("")))), F.array(*map(F.lit, known)))
    # The empty term stands for the file itself.
    counts = {r["term"]: r["count"] for r in files.select(F.explode(F.array_append(own, "")).alias("term")).groupBy("term").count().collect()}
    weight = lambda n: math.log((1 + counts.get("", 0)) / (1 + n)) + 1
    return {t: weight(counts.get(t, 0)) for t in known}, weight(0)


def _possible(said: Column) -> Column:
    """The licences whose ``TELLS`` a text does not contradict."""
    plain = F.regexp_replace(F.lower(said), r"\s+", " ")
    return F.array_compact(F.array(*[F.when(plain.rlike(must) & ~plain.rlike(never), F.lit(name)) for name, (must, never) in TELLS.items()]))


def read_statements(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """Each path as ``file``, with ``declared``, its SPDX expression, and ``said``, its parts that name a licence.

    Written once, so what follows does not read the texts again.
    """
    names = files[text].rlike(ANCHOR)
    said = F.filter(_said(files[path], files[text]), lambda s: s["said"].rlike(ANCHOR))
    declared = F.nullif(F.regexp_extract(files[text], SPDX, 1), F.lit(""))
    return settle(files.select(files[path].alias("file"), F.when(names, declared).alias("declared"), F.when(names, said).alias("said")),
                  "license_statements")


def stated_licenses(files: DataFrame, path: str = "path", text: str = "text", read: DataFrame | None = None) -> DataFrame:
    """The licence that each file states: ``file`` (its path), ``license`` and ``score``.

    A declared SPDX expression stands as it is, with score 1.  Else every
    line and sentence that names a licence is compared with the known
    statements by the cosine of their TF-IDF vectors, and the whole header or
    licence file with whole licence texts.  A file has the licence of the
    whole text it equals to 0.8, else of its best statement, if that reaches
    0.6.  A text that lacks the version or words that tell a licence from
    similar ones does not state it.  Of equal scores the first name wins.
    ``read`` are the ``read_statements`` of the files, if at hand.
    """
    weights, unseen = term_weights(files[text], files)
    read = read_statements(files, path, text) if read is None else read
    spark = files.sparkSession
    vectors = []
    for i, (name, whole, said) in enumerate(_wordings()):
        tf = Counter(re.findall(_TERM, said.lower()))
        norm = math.sqrt(sum((n * weights[t]) ** 2 for t, n in tf.items()))
        vectors += [(name, whole, i, t, weights[t], n * weights[t] / norm) for t, n in tf.items()]
    statements = F.broadcast(spark.createDataFrame(
        vectors, "license string, whole boolean, line int, term string, idf double, share double"))
    lines = read.where("declared is null").select("file", F.inline("said")).distinct().withColumn("at", F.xxhash64("whole", "said"))
    terms = lines.select("file", "whole", "at", F.explode(_terms(F.col("said"))).alias("term")).groupBy(
        "file", "whole", "at", "term").agg(F.count(F.lit(1)).alias("n"))
    idf = F.broadcast(statements.select("term", "idf").distinct())
    weighed = terms.join(idf, "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(unseen))).drop("idf")
    norms = weighed.groupBy("file", "at").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = weighed.join(statements.drop("idf"), ["term", "whole"]).groupBy("file", "whole", "at", "license", "line").agg(
        F.sum(F.col("w") * F.col("share")).alias("dot"))
    both = dots.join(norms.withColumnsRenamed({"file": "of", "at": "where"}),
                     F.col("file").eqNullSafe(F.col("of")) & (F.col("at") == F.col("where")))
    scored = both.select("file", "at", "license", "whole", F.least(F.col("dot") / F.col("norm"), F.lit(1.0)).alias("score")).where(
        F.col("score") >= F.when(F.col("whole"), 0.8).otherwise(0.6))
    told = lines.select(F.col("file").alias("of"), F.col("at").alias("where"), F.explode(_possible(F.col("said"))).alias("told"))
    scored = scored.join(told, F.col("file").eqNullSafe(F.col("of")) & (F.col("at") == F.col("where")) & (F.col("license") == F.col("told")), "left_semi")
    best = scored.groupBy("file").agg(F.min(F.struct((~F.col("whole")).alias("part"), (-F.round("score", 9)).alias("less"), "license")).alias("b"))
    declared = read.where("declared is not null").groupBy("file").agg(F.min("declared").alias("license")).withColumn("score", F.lit(1.0))
    found = best.select("file", "b.license", (-F.col("b.less")).alias("score")).join(
        declared.select(F.col("file").alias("of")), F.col("file").eqNullSafe(F.col("of")), "left_anti")
    return declared.unionByName(found)


def _directory(path: Column) -> Column:
    """The part of a path before its last slash; the top is empty."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def license_scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` as struct ``row`` with ``license``, ``score`` and ``origin``.

    A file's own statement counts first (``stated``).  Else it has the licence of
    the licence file in its directory or the nearest one above
    (``inherited``, with ``origin_dir``).  If a directory has several licence
    files the best score wins; if it has some and none is recognised, nothing
    is inherited from further up, as its terms are others.  A notice file
    without a licence does not count.  Files with neither, or without a
    path, have NULLs.
    """
    read = read_statements(files, path, text)
    stated = settle(stated_licenses(files, path, text, read), "stated_licenses")
    own_files = read.select(F.col("file").alias("at")).where(F.col("at").rlike(LICENSE_FILE)).join(
        stated, F.col("at") == F.col("file"), "left").where(F.col("license").isNotNull() | ~F.col("at").rlike(_NOTICE))
    of_dir = own_files.groupBy(_directory(F.col("at")).alias("origin_dir")).agg(
        F.min(F.when(F.col("license").isNotNull(), F.struct((-F.col("score")).alias("less"), "license"))).alias("b"))
    dirs = read.select(_directory(F.col("file")).alias("dir")).where("dir is not null").distinct()
    parts = F.split("dir", "/")
    above = dirs.select("dir", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(
        F.slice(parts, F.lit(1), n), "/"))).alias("origin_dir"))
    nearest = above.join(of_dir, "origin_dir").groupBy("dir").agg(
        F.max(F.struct(F.length("origin_dir").alias("deep"), "origin_dir", "b")).alias("n")).select(
        "dir", F.col("n.origin_dir"), F.col("n.b.license").alias("inherited"), (-F.col("n.b.less")).alias("dir_score"))
    rows = files.select(F.struct(*[files[c] for c in files.columns]).alias("row"), files[path].alias("at"))
    joined = rows.join(stated, F.col("at") == F.col("file"), "left").join(
        nearest, _directory(F.col("at")) == F.col("dir"), "left")
    own = F.col("license").isNotNull()
    return joined.select("row", F.coalesce("license", "inherited").alias("license"),
                         F.coalesce("score", "dir_score").alias("score"),
                         F.when(own, "stated").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
                         F.when(~own & F.col("inherited").isNotNull(), F.col("origin_dir")).alias("origin_dir"))
