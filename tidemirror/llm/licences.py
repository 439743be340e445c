"""Find the licences that a document states, sentence by sentence.

A text is cut into sentences at blank lines and full stops, which are
normalised to lower-case words.  A known sentence may be wrapped over lines.
It begins and ends at the end of a line, a sentence, a colon or a semicolon.
Sentences that only name a licence vary too much for that; they are known by
the words that state it, such as "under the MIT License".  No pattern looks
farther than a few hundred characters, so the time grows with the text alone.
Known licence sentences have identifiers.  The identifiers found in a
document, in order, are then matched against ordered rules: a licence is
stated where all sentences of one of its rules follow each other, whatever
other text stands between them.

Only documents with a word that every licence sentence contains are cut up at
all.  Everything is an expression over one row, so nothing is moved.

Null and empty texts state nothing and get empty arrays.  A licence that is
stated several times is reported once, at its first place in the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Words without which no sentence below can occur.
HINT = (r"(?i)licen[sc]e|permission|redistribution|copyright|software|endorse|rights\W+reserved|public\W+domain|"
        r"attribution|cc0|cc\W+by|gpl|spdx|unencumbered")

# Identifier and pattern of a whole normalised sentence.  Digits of versions are words of their own.
# A space also stands for a line break, a dot does not.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or.*",
    "as-is": r"(the|this) software is provided (by [\s\S]{0,200}?)?as is .*",
    "isc-grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee.*",
    "apache2-comply": r"you may not use this file except in compliance with the license",
    "apache2-copy": r"you may obtain a copy of the license at.*",
    "agpl3-grant": r"this (program|software) is free software you can redistribute it [\s\S]{0,200}?affero [\s\S]{0,200}? version 3( .*)?",
    "lgpl2-grant": r"this (program|library|software) is free software you can redistribute it [\s\S]{0,200}?(lesser|library) general "
                   r"[\s\S]{0,200}? version 2( .*)?",
    "lgpl3-grant": r"this (program|library|software) is free software you can redistribute it [\s\S]{0,200}?lesser general "
                   r"[\s\S]{0,200}? version 3( .*)?",
    "gpl2-grant": r"this program is free software you can redistribute it [\s\S]{0,300}? version 2( .*)?",
    "gpl3-grant": r"this program is free software you can redistribute it [\s\S]{0,300}? version 3( .*)?",
    "mpl2-grant": r"this source code form is subject to the terms of the mozilla public license( v)?( 2.*)?",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted.*",
    "bsd-source": r"redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r"neither the names? of [\s\S]{0,200}? may be used to endorse or promote products.*",
    "reserved": r"(copyright .*)?all rights reserved",
}
UNDER = r"(under (the |an? )?(terms of (the )?)?|spdx license identifier )"
VERSION = r"( version)? ?v? ?"
# Identifier and pattern of the words that name a licence within a sentence.
NAMES = {
    "mit-name": rf"{UNDER}mit( licen[sc]e|$)",
    "apache2-name": rf"{UNDER}apache( software)?( licen[sc]e)?{VERSION}2( 0)?( the license)?",
    "agpl3-name": rf"{UNDER}(gnu )?(agpl|affero general public licen[sc]e){VERSION}3",
    "lgpl2-name": rf"{UNDER}(gnu )?(lgpl|lesser general public licen[sc]e){VERSION}2",
    "lgpl3-name": rf"{UNDER}(gnu )?(lgpl|lesser general public licen[sc]e){VERSION}3",
    "gpl2-name": rf"{UNDER}(gnu )?(gpl|general public licen[sc]e){VERSION}2",
    "gpl3-name": rf"{UNDER}(gnu )?(gpl|general public licen[sc]e){VERSION}3",
    "mpl2-name": rf"{UNDER}(mpl|mozilla public licen[sc]e){VERSION}2",
    "bsd3-name": rf"{UNDER}bsd 3 clause",
    "bsd2-name": rf"{UNDER}bsd 2 clause",
    "isc-name": rf"{UNDER}isc( licen[sc]e|$)",
    "unlicense-name": rf"{UNDER}unlicense",
    "cc0": r"(cc0|dedicated to the public domain(?=$| (by|under|using|with|worldwide)\b))",
    "cc-by-nc-nd": r"(cc by nc nd|attribution noncommercial (noderivatives|noderivs))",
    "cc-by-nc-sa": r"(cc by nc sa|attribution noncommercial sharealike)",
    "cc-by-nc": r"(cc by nc|attribution noncommercial)",
    "cc-by-nd": r"(cc by nd|attribution (noderivatives|noderivs))",
    "cc-by-sa": r"(cc by sa|attribution sharealike)",
    "cc-by": rf"({UNDER}|licen[sc]ed? (is )?)(cc by|creative commons attribution)"
             r"(?=$| (\d|licen[sc]e|international|unported|see|unless|except|and)\b)",
}
PATTERNS = {name: pattern.replace(" ", r"\s") for name, pattern in (SENTENCES | NAMES).items()}

# Licence and the sentences that state it, in order.  Longer rules of a family come first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant", "as-is")),
    ("Apache-2.0", ("apache2-name", "apache2-comply", "apache2-copy")),
    ("Apache-2.0", ("apache2-name",)),
    ("AGPL-3.0", ("agpl3-grant",)),
    ("AGPL-3.0", ("agpl3-name",)),
    ("LGPL-2.1", ("lgpl2-grant",)),
    ("LGPL-2.1", ("lgpl2-name",)),
    ("LGPL-3.0", ("lgpl3-grant",)),
    ("LGPL-3.0", ("lgpl3-name",)),
    ("MPL-2.0", ("mpl2-grant",)),
    ("MPL-2.0", ("mpl2-name",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Unlicense", ("unlicense-name",)),
    ("ISC", ("isc-name",)),
    ("BSD-3-Clause", ("bsd3-name",)),
    ("BSD-2-Clause", ("bsd2-name",)),
    ("GPL-2.0", ("gpl2-grant",)),
    ("GPL-2.0", ("gpl2-name",)),
    ("GPL-3.0", ("gpl3-grant",)),
    ("GPL-3.0", ("gpl3-name",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "as-is")),
    ("CC0-1.0", ("cc0",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("All rights reserved", ("reserved",)),
)


def normalised_sentences(text: Column) -> Column:
    """Sentences that could be about licences, as lower-case words separated by single spaces or line breaks."""
    hinted = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*+\n|[.!?]+(?=\s|$)"), lambda s: s.rlike(HINT))

    def normal(sentence: Column) -> Column:
        parts = F.regexp_replace(F.lower(sentence), r"[:;]+(?=\s|$)", "\n")
        words = F.regexp_replace(parts, r"[^\p{L}\p{N}\n]+", " ")
        return F.btrim(F.regexp_replace(words, r" ?\n[ \n]*", "\n"), F.lit(" \n"))

    return F.transform(hinted, normal)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    def identify(sentence: Column) -> Column:
        known = F.lit(None).cast("string")
        for name, pattern in reversed(PATTERNS.items()):
            known = F.when(sentence.rlike(rf"\A(?:{pattern})\z"), name).otherwise(known)
        return known

    whole, part = ("|".join(PATTERNS[name] for name in known) for known in (SENTENCES, NAMES))
    any_known = F.lit(rf"(?m)^(?:{whole})$|\b(?:{part})\b")
    found = F.flatten(F.transform(normalised_sentences(text), lambda s: F.regexp_extract_all(s, any_known, F.lit(0))))
    return F.when(text.rlike(HINT), F.array_compact(F.transform(found, identify))).otherwise(
        F.array().cast("array<string>"))


def stated_licences(ids: Column) -> Column:
    """Names of the licences whose rules occur in the sentence identifiers."""
    joined = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    found = F.array(*[F.when(joined.contains(" " + "  ".join(rule) + " "), name) for name, rule in RULES])
    return F.array_distinct(F.array_compact(found))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``licences`` and the ``sentence_ids`` that they rest on."""
    rows = docs.select(docs[id_col], F.coalesce(docs[text_col], F.lit("")).alias("text_to_scan"))
    return (rows.select(id_col, sentence_ids(F.col("text_to_scan")).alias("sentence_ids"))
            .select(id_col, stated_licences(F.col("sentence_ids")).alias("licences"), "sentence_ids"))
