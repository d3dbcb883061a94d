"""Find license statements in texts with ordered signature rules.

Texts are first reduced to words in lower case. A keyword test lets the few texts
that may hold a statement through to the signatures. These are tried at every word,
in order of priority, and the first that fits gives the interval that begins there.
An interval that lies inside another is dropped; one that only overlaps it stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are counted wherever their words stand consecutively, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License names as they are written, in words; more specific names come first.
LICENSES = {
    "cc-by-nc-nd": r"(cc by nc nd|creative commons attribution noncommercial no ?deriv(ative)?s)",
    "cc-by-nc-sa": r"(cc by nc sa|creative commons attribution non ?commercial share ?alike)",
    "cc-by-nc": r"(cc by nc|creative commons attribution non ?commercial)",
    "cc-by-nd": r"(cc by nd|creative commons attribution no ?deriv(ative)?s)",
    "cc-by-sa": r"(cc by sa|creative commons attribution share ?alike)",
    "cc0": r"(cc0|cc zero|creative commons zero)",
    "cc-by": r"(cc by|creative commons attribution)",
    "agpl": r"(agpl(v\d)?|gnu affero general public license)",
    "lgpl": r"(lgpl(v\d)?|gnu (lesser|library) general public license)",
    "gpl": r"(gpl(v\d)?|gnu gpl(v\d)?|(gnu )?general public license)",
    "gfdl": r"(gfdl|gnu free documentation license)",
    "apache": r"apache( software)? license",
    "mit": r"(mit|expat|x11) license",
    "bsd-2-clause": r"((2|two) clause bsd|simplified bsd|bsd 2 clause|freebsd)( license)?",
    "bsd-3-clause": r"((3|three) clause bsd|(new|modified|revised) bsd|bsd 3 clause)( license)?",
    "bsd": r"bsd( style)? license",
    "mpl": r"(mozilla public license|mpl)",
    "epl": r"(eclipse public license|epl)",
    "eupl": r"(european union public licen[cs]e|eupl)",
    "cddl": r"(common development and distribution license|cddl)",
    "artistic": r"artistic license",
    "isc": r"isc license",
    "zlib": r"(zlib|libpng)( libpng)? license",
    "boost": r"boost software license",
    "unlicense": r"unlicense",
    "wtfpl": r"(wtfpl|do what the fuck you want to public license)",
    "python": r"(python software foundation|psf) license",
    "postgresql": r"postgresql license",
    "php": r"php license",
    "ruby": r"ruby license",
    "openssl": r"openssl license",
    "ofl": r"(sil )?open font license",
    "odbl": r"(open database license|odbl)",
    "upl": r"universal permissive license",
    "ncsa": r"(university of illinois )?ncsa( open source)? license",
    "ms-pl": r"microsoft public license",
    "ms-rl": r"microsoft reciprocal license",
    "bsl": r"business source license",
    "sspl": r"(server side public license|sspl)",
    "elastic": r"elastic license",
    "public-domain": r"public domain",
}
LICENSES = {label: name.replace("license", "licen[cs]e") for label, name in LICENSES.items()}
#: Names that are everyday words or too short to mean a license outside a statement of one.
SHORT_NAMES = {"mit": "mit", "apache": "apache", "bsd-2-clause": "bsd 2", "bsd-3-clause": "bsd 3", "bsd": "bsd", "isc": "isc", "zlib": "zlib", "boost": "bsl 1", "ofl": "ofl", "upl": "upl", "artistic": "artistic", "postgresql": "postgresql", "python": "psf"}
#: How a license is applied to a work, with the strength of such a statement; a bare name counts least.
STATEMENTS = (
    (r"spdx licen[cs]e identifier {}", 1.0),
    (r"(re)?licen[cs]ed under (the |a |an )?(terms of )?(the )?{}", 1.0),
    (r"(released|distributed|published|available|provided|covered) (under|by) (the |a |an )?(terms of )?(the )?{}", 0.95),
    (r"under (the )?(terms|conditions) of (the )?{}", 0.9),
    (r"(dedicated to|placed in|in) the {}", 0.7),
    (r"{}", 0.5),
)
#: Statements that name no license, with their label and strength.
NOTICES = (
    (r"all rights (are )?reserved", "reserved", 0.9),
    (r"permission is hereby granted free of charge to any person", "mit", 1.0),
    (r"redistribution and use in source and binary forms", "bsd", 0.9),
    (r"this program is free software you can redistribute it", "gpl", 0.9),
    (r"(proprietary and confidential|unauthorized copying)", "proprietary", 0.9),
    (r"copyright (c( \d{4})?|\d{4})", "copyright", 0.4),
)
#: A text without a license name, notice or base phrase at the start of a word holds no statement.
_MAY_HOLD = rf"(?i)(?<!{_WORD[:-1]})(?:{'|'.join([*BASE_PHRASES, *(p for p, _, _ in NOTICES), *LICENSES.values(), 'spdx licen[cs]e identifier', 'licen[cs]ed under'])})".replace(" ?", f"(?:{_GAP})?").replace(" ", _GAP)


def signature_rules() -> list[tuple[str, str, float]]:
    """All rules in the order in which they are tried: pattern over words, label and strength."""
    named = [(form.format(name), label, strength) for form, strength in STATEMENTS for label, name in LICENSES.items()]
    short = [(rf"(spdx licen[cs]e identifier|licen[cs]ed under( the)?) {name}", label, 1.0) for label, name in SHORT_NAMES.items()]
    of_licenses = len(STATEMENTS[:2]) * len(LICENSES)
    return [*NOTICES, *named[:of_licenses], *short, *named[of_licenses:]]


def _words(text: Column) -> Column:
    """How many words a run of words holds, each being followed by a space."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _statements(text: Column, rule: str) -> Column:
    """The different statements in a text that begins with a space, without those that lie inside another."""
    places = rf"(?<= )(?=({rule}) )"
    hits, gaps = F.regexp_extract_all(text, F.lit(places), F.lit(1)), F.split(text, places, -1)

    def add(found: Column, hit: Column) -> Column:
        # How far the statements before reach beyond the place where this one begins.
        reach, own = found["reach"] - F.length(hit["gap"]), F.length(hit["words"])
        kept = F.when(F.array_contains(found["kept"], hit["words"]), found["kept"]).otherwise(F.array_append(found["kept"], hit["words"]))
        return F.when((own > reach) & (own > 0), F.struct(own.alias("reach"), kept.alias("kept"))).otherwise(F.struct(reach.alias("reach"), found["kept"].alias("kept")))

    none = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("kept"))
    return F.aggregate(F.zip_with(hits, gaps, lambda words, gap: F.struct(words.alias("words"), gap.alias("gap"))), none, add)["kept"]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the base phrases' count and places, both label lists and ``score``.

    Words are runs of ASCII letters and digits and of any other character above
    ASCII. ``first_word`` and ``last_word`` are the smallest and largest start of
    a base phrase. ``score`` is the strength of the strongest statement, 0 without
    one. A null or empty text has no words and no labels; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    rules = signature_rules()
    any_rule = "|".join(f"(?:{p})(?= )" for p, _, _ in rules)
    any_base = rf"(?<![^ ])(?:{'|'.join(BASE_PHRASES)}) "
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(F.regexp_replace(text, _GAP, " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.when(text.rlike(_MAY_HOLD), F.concat(F.btrim(lower), F.lit(" ")))
    found = documents.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"), plain.alias("plain"))
    found = found.select("*", F.regexp_extract_all("plain", F.lit(any_base), F.lit(0)).alias("base"), _statements(F.concat(F.lit(" "), "plain"), any_rule).alias("statements"))
    table = F.array(*(F.struct(F.lit(f"^(?:{p})$").alias("pattern"), F.lit(label).alias("label"), F.lit(strength).alias("strength")) for p, label, strength in rules))
    matched = F.transform("statements", lambda hit: F.get(F.filter(table, lambda rule: F.rlike(hit, rule["pattern"])), F.lit(0)))
    found = found.withColumn("matched", F.when(F.size("statements") > 0, matched))
    parts = F.split("plain", any_base, -1)
    base_labels = F.transform(F.array_distinct("base"), lambda hit: F.element_at(F.create_map(*(F.lit(x) for p, label in BASE_PHRASES.items() for x in (f"{p} ", label))), hit))
    none = F.array().cast("array<string>")
    found = found.withColumn("base_labels", F.coalesce(base_labels, none))
    some = F.size("base") > 0
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id", "n_words", F.greatest(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.when(some, _words(F.get(parts, F.lit(0)))).cast("long").alias("first_word"),
        F.when(some, F.col("n_words") - _words(F.element_at(parts, -1)) - _words(F.element_at("base", -1))).cast("long").alias("last_word"),
        joined(F.col("base_labels")).alias("base_labels"),
        joined(F.concat("base_labels", F.coalesce(F.transform("matched", lambda m: m["label"]), none))).alias("labels"),
        F.coalesce(F.array_max(F.transform("matched", lambda m: m["strength"])), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
