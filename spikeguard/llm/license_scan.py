"""Licence mentions by ordered signature rules over the words of a text.

A text is reduced to its lower-case words with one space between them. A cheap
keyword test comes first, for the text and then for each rule; only the rules whose
keyword occurs run their pattern. Every match is an interval of words. A match that
lies inside a match of a stronger rule, or inside a longer one of the same strength,
is suppressed.

Rules come from three lists: names of licences with the ways in which texts refer to
them, SPDX identifiers, and sentences by which a licence text is known without its name.
All of it is DataFrame expressions in one pass over the table, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, pattern of the name, and a text that every match holds.
LICENCES = [
    ("gpl", "gnu general public licen[cs]e", "gnu general"),
    ("gpl", "(?:gnu )?gplv?[123]?", " gpl"),
    ("lgpl", "gnu (?:lesser|library) general public licen[cs]e", "general public"),
    ("lgpl", "(?:gnu )?lgplv?[23]?", " lgpl"),
    ("agpl", "gnu affero general public licen[cs]e", "affero"),
    ("agpl", "(?:gnu )?agplv?3?", " agpl"),
    ("apache", "apache (?:software )?licen[cs]e", " apache"),
    ("mit", "(?:mit|expat|x11) licen[cs]e", " licen"),
    ("bsd", "(?:(?:new|modified|simplified|revised|[234] clause) )?bsd (?:[234] clause )?licen[cs]e", " bsd"),
    ("cc-by", "cc by", " cc by"),
    ("cc-by-sa", "cc by sa", " cc by sa"),
    ("cc-by-nc", "cc by nc", " cc by nc"),
    ("cc-by-nd", "cc by nd", " cc by nd"),
    ("cc-by-nc-sa", "cc by nc sa", " cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd", " cc by nc nd"),
    ("cc-by", "creative commons attribution", "commons attribution"),
    ("cc-by-sa", "creative commons attribution share ?alike", "commons attribution share"),
    ("cc-by-nc", "creative commons attribution non ?commercial", "commons attribution non"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?", "commons attribution no"),
    ("cc0", "cc0", " cc0"),
    ("cc0", "(?:creative commons|cc) zero", " zero"),
    ("mpl", "mozilla public licen[cs]e", "mozilla public"),
    ("epl", "eclipse public licen[cs]e", "eclipse public"),
    ("cddl", "common development and distribution licen[cs]e", "common development"),
    ("eupl", "european union public licen[cs]e", "union public"),
    ("artistic", "artistic licen[cs]e", " artistic"),
    ("isc", "isc licen[cs]e", " isc licen"),
    ("zlib", "zlib licen[cs]e", " zlib"),
    ("boost", "boost software licen[cs]e", " boost"),
    ("ofl", "(?:sil )?open font licen[cs]e", "open font"),
    ("psf", "python software foundation licen[cs]e", "software foundation"),
    ("postgresql", "postgresql licen[cs]e", " postgresql"),
    ("unlicense", "the unlicen[cs]e", " unlicen"),
    ("wtfpl", "wtfpl", " wtfpl"),
]
VERSION = "(?: v| version)?(?: [0-9]{1,2}){1,2}"
# The ways to refer to a licence, strongest first: pattern, a part that every match holds, and confidence.
REFERENCES = [
    ("spdx licen[cs]e identifier (?:{name})(?:{version})?", "spdx", 1.0),
    ("(?:re)?licen[cs]ed (?:to you )?under (?:the )?(?:terms of (?:the )?)?(?:{name})(?:{version})?", "licen", 0.95),
    ("released under (?:the )?(?:terms of (?:the )?)?(?:{name})(?:{version})?", "released", 0.95),
    ("distributed under (?:the )?(?:terms of (?:the )?)?(?:{name})(?:{version})?", "distributed", 0.95),
    ("(?:available|published|provided) under (?:the )?(?:terms of (?:the )?)?(?:{name})(?:{version})?", "under", 0.9),
    ("under the terms of (?:the )?(?:{name})(?:{version})?", "terms", 0.9),
    ("subject to (?:the )?(?:terms of (?:the )?)?(?:{name})(?:{version})?", "subject", 0.85),
    ("copy of (?:the )?(?:{name})(?:{version})?", "copy", 0.8),
    ("(?:{name}){version}", "", 0.8),
    ("(?:{name})", "", 0.6),
]
# SPDX identifiers as words: label, pattern, a text that every match holds, and whether they mean a licence
# without a word of licensing before them. "MIT", "ISC" or "EPL 2-0" alone mean other things as well.
SPDX_IDS = [
    ("apache", "apache (?:1 [01]|2 0)(?! (?:[0-9]|web|http|httpd|server))", " apache", True),
    ("bsd", "bsd [1234] clause(?: clear| patent| attribution| lbnl| uc)?", " bsd", True),
    ("0bsd", "0bsd", " 0bsd", True),
    ("mpl", "mpl (?:1 [01]|2 0)", " mpl", True),
    ("cddl", "cddl(?: 1 [01])?", " cddl", True),
    ("eupl", "eupl(?: 1 [012])?", " eupl", True),
    ("artistic", "artistic [12] 0", " artistic", True),
    ("boost", "bsl 1 0", " bsl", True),
    ("ofl", "ofl 1 [01]", " ofl", True),
    ("odbl", "odbl(?: 1 0)?", " odbl", True),
    ("gfdl", "gfdl(?: 1 [123])?", " gfdl", True),
    ("cecill", "cecill(?: [bc])?(?: [12] [01])?", " cecill", True),
    ("ms-pl", "ms pl", " ms pl", True),
    ("ms-rl", "ms rl", " ms rl", True),
    ("psf", "psf 2 0", " psf", True),
    ("mit", "(?:mit(?: 0)?|x11)", "", False),
    ("isc", "isc", " isc", False),
    ("zlib", "zlib", " zlib", False),
    ("unlicense", "unlicense", " unlicense", False),
    ("postgresql", "postgresql", " postgresql", False),
    ("ncsa", "ncsa", " ncsa", False),
    ("epl", "epl [12] 0", " epl", False),
    ("psf", "python 2 0(?: 1)?", " python", False),
    ("afl", "afl [123] [012]", " afl", False),
    ("osl", "osl [123] [01]", " osl", False),
    ("ecl", "ecl [12] 0", " ecl", False),
    ("upl", "upl 1 0", " upl", False),
]
# The places of identifiers: pattern, a text that must occur with it, priority among the references, and confidence.
# The second is for expressions such as "Apache-2.0 OR MIT" and counts only in texts with an SPDX tag.
SPDX_PLACES = [
    ("spdx licen[cs]e identifier {id}", "spdx", 0, 1.0),
    ("(?:or|and) {id}", "spdx", 0, 0.9),
    ("(?:re)?licen[cs]ed under (?:the )?(?:terms of (?:the )?)?{id}", "licen", 1, 0.95),
    ("licen[cs]es? {id}", "licen", 8, 0.7),
]
# Sentences of licence texts and of the notices that go with them: label, pattern, and a text that every match holds.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "permission notice"),
    ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that", "hereby granted"),
    ("0bsd", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software", "hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd", "redistributions of source code must retain the above copyright notice", "redistributions of source"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice", "redistributions in binary"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission", "endorse or promote"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "required by applicable law"),
    ("gpl", "the gnu general public license is a free copyleft license for software and other kinds of works", "free copyleft"),
    ("gpl", "the gnu general public license is intended to guarantee your freedom to share and change free software", "guarantee your freedom"),
    ("agpl", "the gnu affero general public license is a free copyleft license for software and other kinds of works", "free copyleft"),
    ("lgpl", "this library is free software you can redistribute it and or modify it", "this library is free"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at", " mpl"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software", "misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "misrepresented"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", "hereby granted"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software", "hereby granted"),
    ("psf", "psf hereby grants licensee a nonexclusive royalty free world wide license", " psf"),
    ("postgresql", "this software and its documentation for any purpose without fee and without a written agreement is hereby granted", "hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("wtfpl", "do what the fuck you want to public license", "you want to public"),
    ("cc0", "waived all copyright and related or neighboring rights", "neighboring rights"),
]
# No pattern matches more words than this.
MAX_WORDS = 24
# A text without any of these matches no rule.
TEXT_KEYWORDS = ["licen", " cc", "commons", "gpl", " wtfpl"]
TEXT_KEYWORDS += sorted({held for _, _, held, alone in SPDX_IDS if alone} | {held for _, _, held in SENTENCES})

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def rules() -> list[tuple[int, float, str, str, str]]:
    """All rules as (priority, confidence, label, keywords, pattern); 0 is the strongest priority."""
    named = [
        (priority, confidence, label, f"{own}|{held}", pattern.format(name=name, version=VERSION))
        for priority, (pattern, held, confidence) in enumerate(REFERENCES)
        for label, name, own in LICENCES
    ]
    placed = [
        (priority, confidence, label, f"{own}|{held}", pattern.format(id=name))
        for pattern, held, priority, confidence in SPDX_PLACES
        for label, name, own, _ in SPDX_IDS
    ]
    alone = [(len(REFERENCES) - 1, 0.6, label, own, name) for label, name, own, by_itself in SPDX_IDS if by_itself]
    return named + placed + alone + [(0, 0.95, label, held, sentence) for label, sentence, held in SENTENCES]


def words_of(text: Column) -> Column:
    """The lower-case words of a text, each with a space before it and after it; ' ' if there are none.

    Letters outside A-Z that have a lower-case form stay letters, so words and their places do not change.
    """
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), NOT_A_WORD, " ")


def count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


PLACES = "array<struct<first:bigint,last:bigint>>"
# Appending to an array copies it, so the places of many matches are put together from those of so many at a time.
MATCHES_AT_ONCE = 100


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def whole_words(pattern: Column) -> Column:
    return F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))


def places(words: Column, pattern: Column) -> Column:
    """``first`` and ``last`` word number of every match of ``pattern``, which stands for whole words."""
    whole = whole_words(pattern)
    found = F.regexp_extract_all(words, whole, F.lit(0))
    between = F.split(words, whole)
    # The last piece has no match after it.
    pairs = F.filter(F.arrays_zip(between.alias("0"), found.alias("1")), lambda pair: pair["1"].isNotNull())

    def add(done: Column, pair: Column) -> Column:
        first = done["at"] + count_spaces(pair["0"])
        last = first + count_spaces(pair["1"])
        place = F.struct((first - 1).cast("long").alias("first"), (last - 1).cast("long").alias("last"))
        return F.struct(last.alias("at"), F.concat(done["places"], F.array(place)).alias("places"))

    def placed(some: Column) -> Column:
        return F.aggregate(some, F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("places")), add)

    def join(done: Column, part: Column) -> Column:
        moved = F.transform(
            part["places"],
            lambda p: F.struct((p["first"] + done["at"]).alias("first"), (p["last"] + done["at"]).alias("last")),
        )
        return F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["parts"], F.array(moved)).alias("parts"))

    def in_parts(many: Column) -> Column:
        last = F.floor((F.size(many) - 1) / F.lit(MATCHES_AT_ONCE)).cast("int")
        parts = F.transform(
            F.sequence(F.lit(0), last), lambda i: placed(F.slice(many, i * MATCHES_AT_ONCE + 1, F.lit(MATCHES_AT_ONCE)))
        )
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{PLACES}>").alias("parts"))
        return F.flatten(F.aggregate(parts, start, join)["parts"])

    return _bound(
        pairs, lambda p: F.when(F.size(p) <= MATCHES_AT_ONCE, placed(p)["places"]).otherwise(in_parts(p))
    )


def _matches(words: Column, table: Column) -> Column:
    """All matches of a table of rules, those whose keywords are missing left out before any pattern runs."""
    possible = F.filter(
        table,
        lambda r: F.forall(r["keywords"], lambda k: F.contains(words, k)) & F.rlike(words, whole_words(r["pattern"])),
    )
    per_rule = F.transform(
        possible,
        lambda r: F.transform(
            places(words, r["pattern"]),
            lambda p: F.struct(
                p["first"].alias("first"), p["last"].alias("last"), r["priority"].alias("priority"),
                r["confidence"].alias("confidence"), r["label"].alias("label"),
            ),
        ),
    )
    return F.flatten(per_rule)


def _distinct(ordered: Column) -> Column:
    """The different matches of a sorted array."""
    return _bound(ordered, lambda all_: F.filter(all_, lambda match, at: (at == 0) | (match != F.get(all_, at - 1))))


def _rule_table(entries: list[tuple[int, float, str, str, str]]) -> Column:
    # One literal instead of thousands keeps the plan small.
    rows = [(*e[:3], [k for k in e[3].split("|") if k], e[4]) for e in entries]
    names = ("priority", "confidence", "label", "keywords", "pattern")
    kind = "array<struct<priority:int,confidence:double,label:string,keywords:array<string>,pattern:string>>"
    return F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])), kind)


def unsuppressed(ordered: Column) -> Column:
    """Of sorted matches, those that lie inside no stronger one and no longer one of equal strength.

    Only neighbours can hold a match: a pattern spans at most ``MAX_WORDS`` words, and at
    most one pattern for each way and licence starts at a word; a sentence and an identifier
    by itself are two more ways.
    """
    reach = MAX_WORDS * (len(REFERENCES) + len(SPDX_PLACES) + 2)

    def free(match: Column, at: Column) -> Column:
        near = F.slice(ordered, F.greatest(F.lit(1), at + 1 - reach), F.lit(2 * reach + 1))
        return ~F.exists(
            near,
            lambda o: (o["first"] <= match["first"])
            & (o["last"] >= match["last"])
            & (
                (o["priority"] < match["priority"])
                | ((o["priority"] == match["priority"]) & (o["last"] - o["first"] > match["last"] - match["first"]))
            ),
        )

    return F.filter(ordered, free)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence mentions of each row.

    ``n_words``; ``n_base, first_word, last_word, base_labels`` for the base phrases
    (their number of places, smallest and largest start, and labels); ``labels`` of all
    mentions; ``score``, the confidence of the strongest; ``mentions``, the unsuppressed
    matches with the first and last word of each. Null and empty texts have no words and
    no mentions; very long ones are scanned whole. Repeated rows are scanned alike; other columns of ``docs`` are ignored.
    """
    empty = F.array().cast("array<struct<first:bigint,last:bigint,priority:int,confidence:double,label:string>>")
    base_rules = _rule_table([(0, 0.6, label, phrase, phrase) for phrase, label in BASE_PHRASES.items()])
    possible = F.lit(False)
    for keyword in TEXT_KEYWORDS:
        possible = possible | F.contains("words", F.lit(keyword))

    def labels(matches: Column) -> Column:
        return F.array_distinct(F.transform(matches, lambda m: m["label"]))

    found = (
        docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
        .withColumn("base", F.when(possible, _matches(F.col("words"), base_rules)).otherwise(empty))
        .withColumn(
            "matches",
            F.when(possible, _distinct(F.array_sort(_matches(F.col("words"), _rule_table(rules()))))).otherwise(empty),
        )
        .withColumn("mentions", unsuppressed(F.col("matches")))
    )
    starts = F.transform("base", lambda m: m["first"])
    return found.select(
        "doc_id",
        (count_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(labels(F.col("base"))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels(F.col("base")), labels(F.col("mentions")))), ",").alias("labels"),
        F.coalesce(
            F.array_max(F.transform(F.concat("base", "mentions"), lambda m: m["confidence"])), F.lit(0.0)
        ).alias("score"),
        "mentions",
    )
