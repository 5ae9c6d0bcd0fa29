"""License detection with ordered signature rules.

Each rule is a regular expression with a label, a priority and a keyword that
every match contains.  A document meets only the rules whose keyword it holds.
Overlapping detections are settled by priority and containment: a detection
inside another of the same or a higher priority is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import ROW_KEY, join_on_row_key, pattern_places, with_row_key

#: Phrases that name a license in so many words, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Word characters are ASCII letters and digits and everything beyond ASCII.  The others are
# listed one by one, because Java tests a list with one table look-up but a range at a time.
_OTHERS = "".join(rf"\x{i:02x}" for i in range(128) if not chr(i).isalnum())
_WORD, _GAP = f"[^{_OTHERS}]", f"[{_OTHERS}]"

NOTICE, VERSIONED, NAMED = 1, 2, 3
_CONFIDENCE = {NOTICE: 1.0, VERSIONED: 0.95, NAMED: 0.8}

# Names with the versions they exist in: label, keyword, name, versions.
_VERSIONED_NAMES = [
    ("gpl", "general", "gnu general public licen[cs]e", "1 2 3"),
    ("gpl", "gpl", "gnu gpl", "1 2 3"),
    ("gpl", "gpl", "gpl", "1 2 3"),
    ("lgpl", "lesser", "gnu lesser general public licen[cs]e", "2.1 3"),
    ("lgpl", "library", "gnu library general public licen[cs]e", "2"),
    ("lgpl", "lgpl", "lgpl", "2 2.1 3"),
    ("agpl", "affero", "gnu affero general public licen[cs]e", "1 3"),
    ("agpl", "agpl", "agpl", "1 3"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("apache", "apache", "apache licen[cs]e", "1.0 1.1 2.0"),
    ("apache", "apache", "apache software licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e", "1.0"),
    ("cddl", "distribution", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("cpl", "common", "common public licen[cs]e", "1.0"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("afl", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "software", "open software licen[cs]e", "1.0 1.1 2.0 2.1 3.0"),
    ("bsl", "boost", "boost software licen[cs]e", "1.0"),
    ("busl", "business", "business source licen[cs]e", "1.0 1.1"),
    ("sspl", "server", "server side public licen[cs]e", "1"),
    ("elastic", "elastic", "elastic licen[cs]e", "1 2.0"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("php", "php", "php licen[cs]e", "3.0 3.01"),
    ("python", "python", "python software foundation licen[cs]e", "2"),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
    ("apsl", "apple", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("qpl", "public", "q public licen[cs]e", "1.0"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("cecill", "cecill", "cecill(?: free software licen[cs]e)?", "1.0 1.1 2.0 2.1"),
    ("odbl", "database", "open database licen[cs]e", "1.0"),
    ("odc-by", "attribution", "open data commons attribution licen[cs]e", "1.0"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", ""),
    ("mit", "mit", "mit licen[cs]e", ""),
    ("mit", "expat", "expat licen[cs]e", ""),
    ("isc", "isc", "isc licen[cs]e", ""),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", ""),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e", ""),
    ("postgresql", "postgresql", "postgresql licen[cs]e", ""),
    ("unlicense", "unlicen", "(?:the )?unlicen[cs]e", ""),
    ("wtfpl", "wtfpl", "wtfpl", "1 2"),
    ("beerware", "beer", "beer ?ware licen[cs]e", ""),
    ("bsd", "bsd", "bsd licen[cs]e", ""),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?", ""),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?", ""),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?", ""),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause|0bsd)(?: licen[cs]e)?", ""),
]

# Sentences that stand in the license texts and file headers themselves.
_NOTICES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "purpose", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", f"neither the name of (?:{_WORD}++ ){{1,20}}?nor the names of its contributors may be used to endorse"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software"),
    ("gpl", "redistribute", "redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "redistribute", "redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e"),
    ("agpl", "redistribute", "redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the licen[cs]e"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("bsl", "boost", "distributed under the boost software licen[cs]e"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event"),
    ("wtfpl", "want", "do what the fuck you want to public licen[cs]e"),
    ("cc0", "waived", "has waived all copyright and related or neighboring rights"),
    ("public-domain", "domain", "(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "confidential", "proprietary and confidential"),
    ("proprietary", "permission", "may not be (?:copied|reproduced)(?: or distributed)? without (?:prior )?(?:written )?permission"),
]

_PUBLISHER = " as published by the free software foundation(?: inc)?"

_CC_KINDS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
_CC_WORDS = {"by": "attribution", "sa": "sharealike", "nd": "noderivatives", "nc": "noncommercial"}
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _regex(words: str) -> str:
    """A pattern for words with anything but letters and digits between them."""
    return words.replace(" ?", _GAP + "*+").replace(" ", _GAP + "++")


def _bounded(body: str) -> str:
    return f"(?i)(?<!{_WORD})(?:{body})(?!{_WORD})"


def _version(number: str) -> str:
    """The version after a name: 'version 3', 'v2.0', '(2.0)'; 2.0 and 2 are the same.

    The word 'version' may stand on a line of its own, as in the headings of
    license texts, or after the publisher, as in file headers.
    """
    plain = number.removesuffix(".0").replace(".", r"\.")
    word = rf"(?:{_regex(_PUBLISHER)})?{_GAP}*+(?:either{_GAP}++)?version{_GAP}*+"
    return rf"(?:{word}|{_GAP}{{0,3}}(?:ver{_GAP}{{0,3}}|v{_GAP}{{0,2}})?){plain}(?:\.0)?(?!\.?[0-9])"


def signature_rules() -> list[tuple[int, int, str, str, str]]:
    """(order, priority, label, keyword, pattern) of every rule, the most telling first."""
    rules = [(NOTICE, label, keyword, _bounded(_regex(words))) for label, keyword, words in _NOTICES]
    for label, keyword, words, versions in _VERSIONED_NAMES:
        rules += [(VERSIONED, f"{label}-{v}", keyword, _bounded(_regex(words) + _version(v))) for v in versions.split()]
        rules += [(VERSIONED, f"{label}-{v}", "spdx", _bounded(rf"spdx-license-identifier:\s{{0,9}}{label}-{v}".replace(".", r"\.")))
                  for v in versions.split()]
        rules.append((NAMED, label, keyword, _bounded(_regex(words))))
    for kind in _CC_KINDS:
        short = f"cc{_GAP}{{1,3}}" + f"{_GAP}{{1,3}}".join(kind.split("-"))
        full = _regex("creative commons ") + f"{_GAP}{{1,3}}".join(_CC_WORDS[k] for k in kind.split("-"))
        for keyword, name in (("cc", short), ("commons", full)):
            rules += [(VERSIONED, f"cc-{kind}-{v}", keyword, _bounded(name + f"(?:{_GAP}{{1,3}}international)?" + _version(v)))
                      for v in _CC_VERSIONS]
            rules.append((NAMED, f"cc-{kind}", keyword, _bounded(name)))
    return [(i, *rule) for i, rule in enumerate(sorted(dict.fromkeys(rules), key=lambda r: r[0]))]


def license_detections(docs: DataFrame) -> DataFrame:
    """(doc_id, _text_hash, label, priority, start, end) of the detections that stand.

    Places are characters from 0, the end exclusive.  Repeated rows give one
    set of detections; a null text has none.
    """
    spark = docs.sparkSession
    rules = _rules_table(spark)
    keywords = F.array(*[F.lit(k) for k in sorted({r[3] for r in signature_rules()})])
    hinted = (with_row_key(docs.select("doc_id", "text")).withColumn("_lower", F.lower("text"))
              .withColumn("_keyword", F.explode(F.filter(keywords, lambda k: F.contains(F.col("_lower"), k))))
              .drop("_lower"))
    place = pattern_places(F.col("text"), F.col("_pattern"))
    found = (hinted.join(F.broadcast(rules), "_keyword").filter(F.expr("text rlike _pattern"))
             .select(*ROW_KEY, "_order", "priority", "label", F.posexplode(place).alias("_at", "_place"))
             .select(*ROW_KEY, "_order", "priority", "label", "_at",
                     F.char_length("_place.before").alias("_gap"), F.char_length("_place.found").alias("_length"))
             .distinct())
    so_far = Window.partitionBy(*ROW_KEY, "_order").orderBy("_at")
    placed = (found.withColumn("end", F.sum(F.col("_gap") + F.col("_length")).over(so_far))
              .withColumn("start", F.col("end") - F.col("_length")))
    before = (Window.partitionBy(*ROW_KEY).orderBy("start", F.desc("end"), "priority", "_order")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.lit(False)
    for p in _CONFIDENCE:
        reach = F.max(F.when(F.col("priority") <= p, F.col("end"))).over(before)
        inside = inside | ((F.col("priority") == p) & (F.coalesce(reach, F.lit(-1)) >= F.col("end")))
    return (placed.withColumn("_inside", inside).filter(~F.col("_inside"))
            .select(*ROW_KEY, "label", "priority", "start", "end"))


def _rules_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(signature_rules(), "_order int, priority int, label string, _keyword string, _pattern string")


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}++")).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Words, license phrases and license labels of every document.

    Returns doc_id, n_words, n_base (places of all ``PHRASES``), first_word and
    last_word (the words where the first and the last of them start, from 0),
    base_labels, labels (with those of the signature rules; distinct, sorted,
    comma-joined) and score (0 for no sign of a license, up to 1 for a notice).
    A null text counts as empty; repeated rows each get their row.
    """
    rows = with_row_key(docs.select("doc_id", "text")).withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("n_words", _count_words(F.col("text")))
    places = []
    for phrase, label in PHRASES.items():
        pattern = _bounded(f"{_GAP}++".join(phrase.split()))
        gaps = F.split(F.col("text"), pattern, -1)
        places.append(F.when(F.col("text").rlike(pattern), F.struct(
            F.lit(label).alias("label"), (F.size(gaps) - 1).cast("long").alias("n"),
            _count_words(F.element_at(gaps, 1)).alias("first"),
            (F.col("n_words") - _count_words(F.element_at(gaps, -1)) - len(phrase.split())).alias("last"))))
    hinted = F.col("text").rlike(rf"(?i)license|cc{_GAP}++by")
    rows = rows.withColumn("_base", F.when(hinted, F.filter(F.array(*places), lambda p: p.isNotNull())))
    base = rows.select(
        *ROW_KEY, "n_words", F.coalesce(F.aggregate("_base", F.lit(0).cast("long"), lambda n, p: n + p["n"]), F.lit(0)).alias("n_base"),
        F.array_min(F.transform("_base", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("_base", lambda p: p["last"])).alias("last_word"),
        F.coalesce(F.transform("_base", lambda p: p["label"]), F.array().cast("array<string>")).alias("_labels"))
    sure = F.element_at(F.create_map(*[F.lit(x) for kv in _CONFIDENCE.items() for x in kv]), F.col("priority"))
    found = (license_detections(docs).groupBy(*ROW_KEY)
             .agg(F.collect_set("label").alias("_more"), F.max(sure).alias("_sure")))
    joined = join_on_row_key(base, found)
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", text(F.col("_labels")).alias("base_labels"),
        text(F.concat("_labels", F.coalesce("_more", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce("_sure", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.8).otherwise(0.0)).alias("score"))
