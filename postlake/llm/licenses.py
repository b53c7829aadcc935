"""Licenses that whole texts state, found by windows of words.

Templates are statements such as "Released under the MIT License", wordings by which source
files refer to a license without naming it, and full license texts, which are cut into
passages.  A document is read in overlapping windows of words.  The MinHash values of each
window, one to a band, are looked up among those of the passages; so many bands make it all
but certain that a window which holds a passage meets it in one.  What is retrieved is then
verified exactly: the share of the passage's five-word shingles that the window contains.

Names with fewer than five words around them have no shingle; patterns find those.
Everything is a Spark SQL expression.
"""

import functools
import math
import operator
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: How often a window that holds a notice may share no band with it.
MAX_MISSES = 1e-4
#: How much of a license's own text must be there, in passages that each hold.
MIN_TEXT = 0.5
#: Longest passage, in words, of each size of window.
SIZES = (8, 16, 32, 64)
#: Kinds of evidence, the best last.
WORDING, STATED, FULL_TEXT = 1, 2, 3

#: Wordings by which texts and source files state their license without naming it.
NOTICES = {
    "Apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "GPL-3.0": ["You should have received a copy of the GNU General Public License along with this program"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
}
#: Licenses that share a wording with the one it stands for; if one of them is stated, it is meant.
SAME_WORDING = {"BSD-3-Clause": ["BSD-2-Clause"], "GPL-3.0": ["GPL-2.0"]}
#: Licenses of which a full license text speaks without being theirs.
SPOKEN_OF = {
    "GPL-3.0": ["AGPL-3.0"],
    "LGPL-2.1": ["GPL-2.0", "GPL-3.0"],
    "LGPL-3.0": ["GPL-2.0", "GPL-3.0"],
    "MPL-2.0": ["AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1"],
}
_LEADS = ["licensed under", "released under", "distributed under", "available under"]
_COMMONS = {"": "", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-SA": "-ShareAlike"}
#: Statements of five words or more, which name the license and its version.
STATEMENTS = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["under the BSD 2-Clause License"],
    "BSD-3-Clause": ["under the BSD 3-Clause License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": [f"{lead} the ISC License" for lead in _LEADS],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": [f"{lead} the MIT License" for lead in _LEADS],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
} | {
    f"CC-BY{short}-4.0": [f"licensed under CC BY{short} 4.0", f"licensed under a Creative Commons Attribution{long} 4.0"]
    for short, long in _COMMONS.items()
}


def _creative_commons(*terms: str) -> str:
    return rf"(?:creative commons attribution|cc by|creativecommons org licenses by){''.join(f' {t}' for t in terms)} v?4 0"


def _gnu(kind: str, short: str, version: str) -> str:
    full = f"gnu {kind}general public license"
    return rf"{full}(?: {short})?(?: as published by the free software foundation(?: either)?)?(?: version)? v?{version}|version {version} of the {full}|{short}(?: version)? v?{version}|{short}v{version}"


_NC, _SA, _ND = "(?:nc|non ?commercial)", "(?:sa|share ?alike)", "(?:nd|no ?deriv(?:ative)?s)"
#: Names that tell a license by themselves, as patterns of lower-cased words with one blank between them.
NAMES = {
    "AGPL-3.0": _gnu("affero ", "agpl", "3"),
    "Apache-2.0": r"apache(?: software)? license(?: version)? v?2",
    "BSD-2-Clause": r"materials provided with the distribution this software is provided by",
    "BSD-3-Clause": r"neither the name of (?:[^ ]+ ){1,12}nor the names of",
    "CC-BY-4.0": _creative_commons(),
    "CC-BY-NC-4.0": _creative_commons(_NC),
    "CC-BY-NC-ND-4.0": _creative_commons(_NC, _ND),
    "CC-BY-NC-SA-4.0": _creative_commons(_NC, _SA),
    "CC-BY-ND-4.0": _creative_commons(_ND),
    "CC-BY-SA-4.0": _creative_commons(_SA),
    "CC0-1.0": r"cc0|creative commons zero|creativecommons org publicdomain zero",
    "GPL-2.0": _gnu("", "gpl", "2"),
    "GPL-3.0": _gnu("", "gpl", "3"),
    "LGPL-2.1": _gnu("lesser ", "lgpl", "2 1"),
    "LGPL-3.0": _gnu("lesser ", "lgpl", "3"),
    "MPL-2.0": r"mozilla public license(?: mpl)?(?: version| v)? v?2",
    "Unlicense": r"this is free and unencumbered software released into the public domain|the unlicense",
}
#: Names that mean something else unless a word such as "license" stands beside them.
SHORT_NAMES = {
    "Apache-2.0": r"apache v?2(?: 0)?",
    "BSD-2-Clause": r"bsd (?:2|two)(?: clause)?|(?:2|two) clause bsd|simplified bsd",
    "BSD-3-Clause": r"bsd (?:3|three)(?: clause)?|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
    "ISC": "isc",
    "MIT": "mit|expat",
    "MPL-2.0": r"mpl v?2(?: 0)?",
    "Unlicense": "unlicense",
}
_LICENSED = r"(?:licensed?(?: identifier| is| under)?|(?:released|distributed|available|published|provided) under)(?: the| an?)?"
#: What every text with a name holds.
_MAY_NAME = r"licen[cs]e|gpl|\bcc0|\bcc[^\p{L}\p{N}]+by\b|creative[^\p{L}\p{N}]+commons|creativecommons|(?:released|distributed|available|published|provided)[^\p{L}\p{N}]+(?:under|by)\b|unencumbered|nor[^\p{L}\p{N}]+the[^\p{L}\p{N}]+names"
#: Of which it holds one; looking for these is cheaper.
_PARTS = ["licen", "gpl", "cc", "creative", "released", "distributed", "available", "published", "provided", "unencumbered", "nor"]


def named_licenses(found: Column) -> Column:
    """The licenses that a list of words names."""
    text = F.concat(F.lit(" "), F.replace(F.array_join(found, " "), F.lit("licence"), F.lit("license")), F.lit(" "))
    tests = []
    for name in sorted(NAMES.keys() | SHORT_NAMES.keys()):
        short = SHORT_NAMES.get(name)
        ways = [NAMES.get(name), short and f"{_LICENSED} (?:{short})|(?:{short}) licensed?"]
        tests.append(F.when(text.rlike(f" (?:{'|'.join(filter(None, ways))}) "), F.lit(name)))
    return F.array_compact(F.array(*tests))


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _part(found: Column, start: Column, length: Column | int) -> Column:
    """Up to `length` items from a place on, counted from 0; `slice` would copy the whole list first."""
    return F.array_compact(F.transform(F.sequence(start, start + length - 1), lambda i: F.get(found, i)))


def shingles(found: Column) -> Column:
    """Hashes of all runs of `SHINGLE_WORDS` words, in order; none for a shorter list."""
    starts = F.when(F.size(found) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(found) - SHINGLE_WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(SHINGLE_WORDS))))


def bands_needed(size: int, n_words: int) -> int:
    """Bands by which a window for notices of up to `size` words meets one of `n_words` often enough."""
    notice, window = max(1, n_words - SHINGLE_WORDS + 1), size + max(1, size // 2) - SHINGLE_WORDS + 1
    shared = MIN_CONTAINMENT * notice
    return math.ceil(math.log(MAX_MISSES) / math.log(1 - min(0.99, shared / (window + notice - shared))))


def _bands(of: Column, size: Column) -> Column:
    """One MinHash value of a shingle set for each band that windows of a size need."""
    n_bands = F.element_at(F.create_map(*(F.lit(x) for s in SIZES for x in (s, bands_needed(s, max(SHINGLE_WORDS, s // 2 + 1))))), size)
    return F.transform(F.sequence(F.lit(1), n_bands), lambda k: F.array_min(F.transform(of, lambda s: F.xxhash64(s, k))))


def full_texts() -> dict[str, list[str]]:
    """The license texts that come with the library."""
    folder = resources.files("postlake.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in sorted(folder.iterdir(), key=lambda f: f.name)}


def _words_of(template: str) -> list[str]:
    return re.findall(r"[^\W_]+", template.lower())


def passages(template: str) -> list[list[str]]:
    """A template cut into even passages of up to 64 words, so that each of its shingles lies in one."""
    own = _words_of(template)
    n_shingles = len(own) - SHINGLE_WORDS + 1
    n = max(1, math.ceil(n_shingles / (SIZES[-1] - SHINGLE_WORDS + 1)))
    return [own[k * n_shingles // n : (k + 1) * n_shingles // n + SHINGLE_WORDS - 1] for k in range(n) if n_shingles > 0]


def template_table(spark: SparkSession, kinds: list[tuple[int, float, dict[str, list[str]]]]) -> DataFrame:
    """The passages of all templates with their shingles.

    `kinds` holds for each kind of template its rank as evidence, the share of its passages'
    shingles that a document must hold, and the texts of each license.  A template of fewer
    than `SHINGLE_WORDS` words can't be found.
    """
    rows = []
    for rank, needed, texts in kinds:
        for name, own in texts.items():
            for variant, template in enumerate(own):
                cut = passages(template)
                rows += [(name, rank, variant, needed, len(cut), i, passage) for i, passage in enumerate(cut)]
    table = spark.createDataFrame(rows, "license string, rank int, variant int, needed double, n_passages int, passage int, own_words array<string>")
    n_words = F.size("own_words")
    size = functools.reduce(lambda wider, s: F.when(n_words <= s, s).otherwise(wider), reversed(SIZES[:-1]), F.lit(SIZES[-1]))
    return table.withColumn("size", size).withColumn("own", F.array_distinct(shingles(F.col("own_words")))).drop("own_words")


def telling_words(templates: list[str]) -> list[str]:
    """Words of which a text has one if it holds a template; other texts aren't read any further.

    One of any words that touch more than 20 % of a short template's shingles must be there.
    A template of several passages is told by a word that it says three times or more, such
    as "license".  The word that serves most templates is taken first.
    """
    open_ = []
    for own in map(_words_of, templates):
        runs = [own[i : i + SHINGLE_WORDS] for i in range(len(own) - SHINGLE_WORDS + 1)]
        needed = (1 - MIN_CONTAINMENT) * len(runs)
        is_told_by = (lambda w, own=own: own.count(w) >= 3) if len(own) > SIZES[-1] else (lambda w, runs=runs, needed=needed: sum(w in run for run in runs) > needed)
        open_.append({w for w in set(own) if len(w) > 5 and is_told_by(w)})
    chosen = []
    while open_ := [own for own in open_ if own and not own & set(chosen)]:
        chosen.append(max(sorted(set().union(*open_)), key=lambda w: (sum(w in own for own in open_), len(w))))
    return chosen


def _windows(size: int, told: Column) -> Column:
    """Windows of 1.5 times `size` words, one every half `size`: each run of `size` words lies in one.

    Of the longest windows, which are for license texts, all are taken, of the others those
    with a telling word.
    """
    step = size // 2
    if size == SIZES[-1]:
        starts = F.sequence(F.lit(0), F.floor(F.size("_words") / step).cast("int"))
    else:
        around = F.transform(told, lambda at: F.floor(at / step).cast("int"))
        starts = F.array_distinct(F.flatten(F.transform(around, lambda k: F.sequence(F.greatest(k - 2, F.lit(0)), k))))

    def window(k: Column) -> Column:
        held = F.array_distinct(_part(F.col("_shingles"), k * step, size + step - SHINGLE_WORDS + 1))
        return F.struct(F.lit(size).alias("size"), held.alias("held"))

    return F.transform(starts, window)


def _held_templates(documents: DataFrame, text: str, key: str, kinds: list[tuple[int, float, dict[str, list[str]]]]) -> DataFrame:
    """Key, license, rank and contained share of each template that a document holds."""
    telling = telling_words([t for _, _, texts in kinds for own in texts.values() for t in own])
    possible = functools.reduce(operator.or_, (F.contains(F.lower(F.col(text)), F.lit(word)) for word in telling), F.lit(False))
    texts = documents.where(possible).select(F.col(key).alias("_key"), words(F.col(text)).alias("_words")).withColumn("_shingles", shingles(F.col("_words")))
    told = F.array_compact(F.transform("_words", lambda word, i: F.when(word.isin(telling), i)))
    texts = texts.withColumn("_told", told)
    windows = texts.select("_key", F.explode(F.concat(*(_windows(size, F.col("_told")) for size in SIZES))).alias("w")).select("_key", "w.*")
    windows = windows.where(F.size("held") > 0)
    keyed = windows.select("_key", "size", "held", F.posexplode(_bands(F.col("held"), F.col("size"))).alias("band", "least"))
    templates = template_table(documents.sparkSession, kinds)
    wanted = templates.select("*", F.posexplode(_bands(F.col("own"), F.col("size"))).alias("band", "least"))
    met = keyed.join(F.broadcast(wanted), ["size", "band", "least"])  # as many rows as the templates have bands
    met = met.withColumn("share", F.size(F.array_intersect("held", "own")) / F.size("own")).where(F.col("share") >= MIN_CONTAINMENT)
    template = ["_key", "license", "rank", "variant", "needed", "n_passages"]
    held = met.groupBy(*template, "passage").agg(F.max("share").alias("share")).groupBy(*template).agg(F.sum("share").alias("shares"))
    return held.select("_key", "license", "rank", "needed", (F.col("shares") / F.col("n_passages")).alias("containment")).where("containment >= needed").drop("needed")


def find_licenses(documents: DataFrame, text: str = "text", key: str = "doc_id", notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Per key with a license: the licenses found, sorted, and the best containment of each.

    Null and empty texts hold none.  Rows with equal keys are taken together.  If `notices`
    are given, these wordings alone are looked for.  Otherwise a license counts if a text
    states it in full, holds 80 % of a wording that stands for it, or holds passages that
    make up half of the license's own text.
    """
    if notices is not None:
        found = _held_templates(documents, text, key, [(WORDING, MIN_CONTAINMENT, notices)])
    else:
        kinds = [(WORDING, MIN_CONTAINMENT, NOTICES), (STATED, 1.0, STATEMENTS), (FULL_TEXT, MIN_TEXT, full_texts())]
        lowered = F.lower(F.col(text))
        may_name = functools.reduce(operator.or_, (F.contains(lowered, F.lit(part)) for part in _PARTS))
        naming = documents.where(may_name).where(lowered.rlike(_MAY_NAME)).select(F.col(key).alias("_key"), F.explode(named_licenses(words(F.col(text)))).alias("license"))
        named = naming.select("_key", "license", F.lit(STATED).alias("rank"), F.lit(1.0).alias("containment"))
        found = _held_templates(documents, text, key, kinds).unionByName(named)
    best = found.groupBy("_key", "license").agg(F.max(F.struct("rank", "containment")).alias("best"))
    licenses = best.groupBy(F.col("_key").alias(key)).agg(F.sort_array(F.collect_list(F.struct("license", "best.rank", "best.containment"))).alias("all"))

    def is_meant(other: Column, one: Column) -> Column:
        """Whether what looks like one license belongs to the other."""
        meant = F.lit(False)
        for name, others in SAME_WORDING.items():
            meant = meant | ((one["license"] == name) & (one["rank"] == WORDING) & (other["rank"] > WORDING) & other["license"].isin(others))
        for name, others in SPOKEN_OF.items():
            meant = meant | ((other["license"] == name) & (other["rank"] == FULL_TEXT) & (one["rank"] < FULL_TEXT) & one["license"].isin(others))
        return meant

    clear = F.filter("all", lambda one: ~F.exists("all", lambda other: is_meant(other, one)))
    return licenses.select(key, F.transform(clear, lambda x: F.struct(x["license"].alias("license"), x["containment"].alias("containment"))).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licenses that its text states, none for most."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id").join(find_licenses(documents), "doc_id", "left")
    names = F.coalesce(F.array_join(F.transform("licenses", lambda x: x["license"]), ","), F.lit(""))
    return found.select("doc_id", F.coalesce(F.size("licenses"), F.lit(0)).alias("n_licenses"), names.alias("licenses"), F.array_min(F.transform("licenses", lambda x: x["containment"])).alias("containment"))
