"""Personal data in whole texts: known forms, and identifiers learned from their context.

E-mail addresses, IP addresses, card and phone numbers have a form of their own.  They and
long strings that look random, like access keys, seed a search for identifiers without a
form, such as customer numbers: the words around the seeds are patterns, a pattern is
trusted if it surrounds more identifiers already trusted than ordinary words and numbers,
and what a trusted pattern surrounds becomes an identifier in turn.  Identifiers not yet
known count neither for a pattern nor against it.  Spark scores this graph of patterns and
identifiers round by round, until a round finds nothing new.  A string that looks random is
reported only where a trusted pattern surrounds it.

All of it is Spark SQL; positions are code points, from 0, the end not included.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import read_table, written

#: Forms in the order in which spans at one place are listed.  A match must begin where a
#: run of its characters begins or the match before it ended, and never gives characters
#: back; that changes no match but keeps long runs from being read again and again.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IDENTIFIER = "identifier"
KINDS = [*FORMS, IDENTIFIER]
#: Words with a digit or an at sign, up to their last letter or digit.
_MENTION = r"(?:(?<!\S)|\G)[^\s0-9@]*+[0-9@](?:\S*[\p{L}\p{N}])?"
#: Of strings that look random: letters and digits take turns so often, and there are so many of both.
_RANDOM = r"(?:[0-9]+-?[A-Za-z]+-?){5}"
RANDOM_CHARS = 20
#: Share of trusted identifiers from which a pattern is trusted.
TRUSTED = 0.5
#: Ordinary words that every pattern is taken to surround besides those seen, so that one seed alone proves nothing.
UNSEEN_WORDS = 2
#: Digits that a learned identifier has at least.
MIN_DIGITS = 4
#: Years, dates, times and amounts, which speak against a pattern like words do.
_ORDINARY_NUMBER = r"^\W*(?:(?:1[5-9]|20)[0-9]{2}s?|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4}|[0-9]{1,2}(?::[0-9]{2}){1,2}|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+[.,][0-9]{1,2})$"
_SPANS = "array<struct<start:int,end:int,value:string>>"
#: Patterns are first held against one text in so many, then against more, and those left against all.
_TEXTS_TRIED = (64, 8, 1)


def _matches(text: Column, pattern: str) -> tuple[Column, Column]:
    """All matches of a pattern, and the text before, between and after them."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def _placed(found: Column, gaps: Column) -> Column:
    """Matches with their positions, from the lengths of what lies between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, i: Column) -> Column:
        begin = state["at"] + F.length(F.get(gaps, i))
        end = begin + F.length(F.get(found, i))
        one = F.struct(begin.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], one).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda s: s["spans"])).otherwise(F.array().cast(_SPANS))


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _may_hold_data(text: Column) -> Column:
    return text.rlike("[0-9@]")


def known_forms(documents: DataFrame, text: str, into: str = "spans") -> DataFrame:
    """`documents` with the spans (start, rank of the kind, end, hash of the value) of all known forms, sorted."""
    out = documents
    for kind, pattern in FORMS.items():
        out = out.withColumn(f"_found_{kind}", F.struct(*(c.alias(n) for c, n in zip(_matches(F.col(text), pattern), ("found", "gaps"), strict=True))))

    def valid_spans(rank: int, kind: str) -> Column:
        placed = _placed(F.col(f"_found_{kind}.found"), F.col(f"_found_{kind}.gaps"))
        valid = F.filter(placed, lambda s: _is_valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("value")))

    lists = [valid_spans(rank, kind) for rank, kind in enumerate(FORMS)]
    return out.withColumn(into, F.sort_array(F.concat(*lists))).drop(*(f"_found_{kind}" for kind in FORMS))


def _mentions(text: Column) -> Column:
    """Words with digits: position, value and the words before and after."""
    found, gaps = _matches(text, _MENTION)
    placed = _placed(found, gaps)

    def with_context(span: Column, i: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["value"].alias("value"),
            F.lower(F.regexp_extract(F.get(gaps, i), r"(?s)^.*(?<!\S)(\S+\s+\S+)\s+$", 1)).alias("before"),
            F.lower(F.regexp_extract(F.get(gaps, i + 1), r"^\s++(\S++\s++\S++)\s", 1)).alias("after"),
        )

    return F.transform(placed, with_context)


def _pattern(side: str, words: Column) -> Column:
    """Names the two words before ("<") or after (">") a place."""
    return F.xxhash64(F.lit(side), F.get(words, F.lit(0)), F.get(words, F.lit(1)))


def _ordinary_words(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How many distinct words without digits each of the `patterns` surrounds: (pattern, n_words)."""
    split = texts.select(F.split(F.lower("_text"), r"\s+").alias("w")).where(F.size("w") > 2)
    places = split.select("w", F.explode(F.sequence(F.lit(0), F.size("w") - 3)).alias("i"))
    first, second, third = (F.get("w", F.col("i") + k) for k in range(3))
    sides = F.array(
        F.struct(F.xxhash64(F.lit("<"), first, second).alias("pattern"), third.alias("word")),
        F.struct(F.xxhash64(F.lit(">"), second, third).alias("pattern"), first.alias("word")),
    )
    found = places.select(F.explode(sides).alias("s")).select("s.*").join(patterns, "pattern")
    # Judged after the join, which few words pass.
    word = F.when(~F.col("word").rlike("[0-9@]") & (F.col("word") != ""), F.xxhash64("word"))
    return found.select("pattern", word.alias("word")).distinct().groupBy("pattern").agg(F.count("word").alias("n_words"))


def learned_identifiers(scanned: DataFrame, texts: DataFrame) -> DataFrame:
    """Identifiers without a known form: (row_key, start, end).

    `scanned` has a row_key, the known `spans` and the `mentions` of each text; `texts` has
    every `_text`.  A pattern's score is the share of trusted identifiers among these and the
    ordinary words and numbers that it surrounds, each counted once.
    """
    overlapping = F.filter("spans", lambda s: (s["start"] < F.col("m.end")) & (s["end"] > F.col("m.start")))
    mentions = scanned.select("row_key", "spans", F.explode("mentions").alias("m")).select("row_key", "m", F.get(overlapping, F.lit(0))["value"].alias("form"))
    likely = F.length(F.regexp_replace("m.value", "[^0-9]", "")) >= MIN_DIGITS
    random = F.rlike("m.value", F.lit(_RANDOM)) & (F.length("m.value") >= RANDOM_CHARS)
    leading = F.length("m.value") - F.length(F.regexp_replace("m.value", r"^[^\p{L}\p{N}]+", ""))
    mentions = mentions.select(
        "row_key",
        (F.col("m.start") + F.when(likely, leading).otherwise(0)).alias("start"),
        "m.end",
        # A number written with blanks is several words but one identifier.
        F.coalesce("form", F.xxhash64("m.value")).alias("identifier"),
        F.col("form").isNull().alias("formless"),
        (F.col("form").isNotNull() | random).alias("known"),
        likely.alias("likely"),
        (F.col("form").isNull() & (~likely | F.col("m.value").rlike(_ORDINARY_NUMBER))).alias("ordinary"),
        F.explode(F.array(*(F.when(F.col(f"m.{side}") != "", _pattern(sign, F.split(f"m.{side}", r"\s+"))) for sign, side in (("<", "before"), (">", "after"))))).alias("pattern"),
    )
    mentions = written(mentions.where(F.col("pattern").isNotNull()), "identifier-mentions")
    edges = mentions.groupBy("pattern", "identifier").agg(
        F.max("known").alias("trusted"), F.max(F.col("formless") & F.col("likely")).alias("teaches"), F.min("ordinary").alias("ordinary")
    )
    # Only patterns that could be trusted and have something to teach.
    useful = edges.groupBy("pattern").agg(F.count_if(~F.col("ordinary")).alias("n"), F.count_if("ordinary").alias("n_numbers"), F.max("teaches").alias("teaches"))
    useful = written(useful.where(F.col("teaches") & (_trust(F.col("n"), F.col("n_numbers")) >= TRUSTED)).select("pattern", "n", "n_numbers"), "identifier-patterns")
    for one_in in _TEXTS_TRIED:
        # More texts only bring more ordinary words, so a pattern that fails on some fails on all.
        tried = texts.where(F.pmod(F.xxhash64("_text"), F.lit(one_in)) == 0)
        counted = useful.select("pattern", "n", "n_numbers").join(_ordinary_words(tried, useful.select("pattern")), "pattern", "left")
        counted = counted.withColumn("n_ordinary", F.col("n_numbers") + F.coalesce("n_words", F.lit(0))).drop("n_words")
        useful = written(counted.where(_trust(F.col("n"), F.col("n_ordinary")) >= TRUSTED), "identifier-patterns")
    edges = written(edges.where(~F.col("ordinary")).join(useful.select("pattern", "n_ordinary"), "pattern").select("pattern", "n_ordinary", "identifier", "trusted"), "identifier-scores")
    n_trusted = -1
    while (n_now := edges.where("trusted").count()) > n_trusted:
        n_trusted = n_now
        patterns = _trusted_patterns(edges)
        found = edges.join(patterns, "pattern", "left_semi").select("identifier").distinct().withColumn("found", F.lit(True))
        grown = edges.join(found, "identifier", "left").withColumn("trusted", F.col("trusted") | F.col("found").isNotNull())
        edges = written(grown.select("pattern", "n_ordinary", "identifier", "trusted"), "identifier-scores")
    return mentions.where("formless AND likely").join(_trusted_patterns(edges), "pattern", "left_semi").select("row_key", "start", "end").distinct()


def _trusted_patterns(edges: DataFrame) -> DataFrame:
    scored = edges.groupBy("pattern", "n_ordinary").agg(F.count_if("trusted").alias("n"))
    return scored.where(_trust(F.col("n"), F.col("n_ordinary")) >= TRUSTED).select("pattern")


def _trust(n_identifiers: Column, n_ordinary: Column) -> Column:
    return n_identifiers / (n_identifiers + n_ordinary + UNSEEN_WORDS)


def personal_data(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the key, a `row_key` of key and text, known `spans` and all of them, `all_spans`.

    Null and empty texts hold none.  Equal rows have the same row_key and the same spans.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(F.col(key), row_key(F.col(key), F.col(text)), content.alias("_text"))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    holding = known_forms(texts.where(_may_hold_data(F.col("_text"))), "_text").withColumn("mentions", _mentions(F.col("_text"))).drop("_text")
    scanned = written(holding, "personal-data")
    more = learned_identifiers(scanned, texts).groupBy("row_key").agg(F.collect_list(F.struct("start", F.lit(len(FORMS)).alias("rank"), "end")).alias("more"))
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    found = scanned.drop("mentions").withColumn("spans", spans).join(more, "row_key", "left")
    found = found.withColumn("all_spans", F.sort_array(F.concat("spans", F.coalesce("more", nothing)))).drop("more")
    others = texts.where(~_may_hold_data(F.col("_text"))).drop("_text").withColumns({"spans": nothing, "all_spans": nothing})
    return found.unionByName(others)


def row_key(key: Column, text: Column) -> Column:
    """Names a row by its key and text, null ones included."""
    return F.struct(key.cast("string").alias("key"), F.xxhash64(text).alias("text")).alias("row_key")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping ones by the first kind."""
    kinds = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        part = F.concat(F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.get(kinds, s["rank"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], F.array_append(state["parts"], part)).otherwise(state["parts"]).alias("parts"))

    return F.aggregate(spans, start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1)))


def without_personal_data(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`documents` with personal data in their texts replaced by its kind; columns stay as they are."""
    clean = documents.where(F.col(text).isNull() | ~_may_hold_data(F.col(text)))
    found = personal_data(documents, text, key).where(F.size("all_spans") > 0).select("row_key", "all_spans").dropDuplicates(["row_key"])
    # In a struct of their own, the input's columns can have any names.
    others = documents.where(_may_hold_data(F.col(text))).select(F.struct(*documents.columns).alias("document"), row_key(F.col(key), F.col(text)))
    cleaned = F.coalesce(redacted(F.col("document")[text], F.col("all_spans")), F.col("document")[text])
    columns = [cleaned.alias(c) if c == text else F.col("document")[c].alias(c) for c in documents.columns]
    return clean.unionByName(others.join(found, "row_key", "left").select(*columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of `documents`: counts of the known forms, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))

    def count(rank: int, kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    counts = [count(rank, kind) for rank, kind in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"), listed(F.col("all_spans")).alias("spans"))
