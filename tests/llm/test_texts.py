"""Tokens, languages, licences and fingerprints of single texts."""

from __future__ import annotations

import os
import random
import time

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tidemirror.llm import bpe, fingerprint, language, licences

ODD = [None, "", " \n\t", "Aé İΣς ß", "lll llll aaaaaaa", "a<|endoftext|>B <|startoftext|>", "it's WE'LL 1234 ½ ２",
       "中文 😀 é \x1c \x85 ​", "x" * 50_000, "!!! ... ?!"]


def test_tokens_equal_the_reference_library(spark):
    reference = Tokenizer.from_file(bpe.default_vocabulary())
    codec = bpe.codec(bpe.default_vocabulary())
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("aeinrst loé'L1.<") for _ in range(30)) for _ in range(2000)]
    for text in texts:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.summary(text) == (len(ids), " ".join(map(str, ids)),
                                       reference.decode(ids, skip_special_tokens=False))


def test_token_columns_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, token_ids int")
    decoded = bpe.decode_tokens(bpe.encode_texts(docs)).collect()
    codec = bpe.codec(bpe.default_vocabulary())
    assert [r.decoded for r in decoded] == [codec.summary(t)[2] for t in ODD]
    assert bpe.token_digests(docs).count() == len(ODD)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    unseen = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~unseen), sample_per_language=100)
    rows = language.predict_languages(docs.where(unseen), model).select("lang", "lang_pred", "score").collect()
    rows = [r for r in rows if r.lang]
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, None),
                                  (4, "123 !?", "en"), (5, "", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}
    assert [r.doc_id for r in language.drop_unidentified(docs).orderBy("doc_id").collect()] == [1, 2]
    assert language.drop_unidentified(docs.limit(0)).count() == 0


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its "
           "files, to deal in it.\nThe above copyright notice and this permission notice shall be included in all "
           'copies or substantial portions.\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.')
    cases = [("Some text.\nLicensed under the Apache License, Version 2.0.\nMore text.", ["Apache-2.0"]),
             (mit, ["MIT"]), (mit.split("\n")[1], []), ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]),
             ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
             ("A driving license is needed.", []), (None, []), ("", []), ("All rights reserved.", ["All rights reserved"])]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)],
                                 "doc_id long, text string, licences string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_fingerprints_tell_order_and_edits(spark):
    pick = random.Random(4)
    words = [f"w{pick.randrange(400)}" for _ in range(900)]
    texts = {"same": words, "edited": words[:450] + [f"n{k}" for k in range(450)], "moved": words[450:] + words[:450],
             "other": [f"v{k}" for k in range(900)]}
    rows = [(name, " ".join(words), " ".join(text)) for name, text in texts.items()]
    rows += [("empty", None, ""), ("half empty", "a b", None), ("one", "a", "a"), ("repeats", "a " * 9000, "a " * 9000)]
    docs = spark.createDataFrame(rows, "name string, one string, other string")
    found = {r.name: r.like for r in docs.select("name", fingerprint.likeness(
        fingerprint.component_hashes(F.col("one")), fingerprint.component_hashes(F.col("other"))).alias("like")).collect()}
    assert found["same"] == found["empty"] == found["one"] == found["repeats"] == 1
    assert found["other"] == found["half empty"] == 0
    assert 0 < found["edited"] < found["moved"] < 1


def test_wrapped_licence_notices(spark):
    as_is = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED.'
    mit = ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software "
           'and associated documentation files (the "Software"), to deal\nin the Software without restriction, subject to '
           "the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\n"
           "copies or substantial portions of the Software.\n\n" + as_is)
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
           "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\n" + as_is)
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions are met:\n{0}Redistributions of source code must retain the above copyright\n   notice, "
           "this list of conditions and the following disclaimer.\n{1}Redistributions in binary form must reproduce the above "
           "copyright\n   notice in the documentation.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
           '\n"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.')
    gpl = ("This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU General "
           "Public License as published by\nthe Free Software Foundation{1} either version {2} of the License, or\n(at your "
           "option) any later version.")
    cases = [(mit, "MIT"), (isc, "ISC"), (bsd.format("1. ", "2. "), "BSD-2-Clause"), (bsd.format("* ", "* "), "BSD-2-Clause"),
             (gpl.format(";", ";", 2), "GPL-2.0"), (gpl.format(":", ",", 3), "GPL-3.0"),
             ("Home\nReleased under the MIT License\nContact", "MIT"), ("Licensed under\nCC BY-NC 4.0", "CC-BY-NC")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {i: [name] for i, (_, name) in enumerate(cases)}


def test_licence_sentences_without_the_word_licence(spark):
    cases = [("Released under CC0.", "cc0"), ("Dedicated to the public\ndomain.", "cc0"),
             ("This text is under CC BY 4.0.", "cc-by"), ("CC BY-SA 4.0", "cc-by-sa"), ("CC BY-ND 4.0", "cc-by-nd"),
             ("CC BY-NC 4.0", "cc-by-nc"), ("CC BY-NC-SA 4.0", "cc-by-nc-sa"), ("Attribution-NonCommercial-NoDerivs", "cc-by-nc-nd"),
             ("This software is provided as is and without support.", "as-is"), ("All rights\nreserved.", "reserved"),
             ("This program is free software: you can redistribute it under version 2 of the GPL.", "gpl2-grant"),
             ("This program is free software: you can redistribute it under version 3 of the GPL.", "gpl3-grant"),
             ("Neither the name of the group may be used to endorse or promote products.", "bsd-endorse")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.sentence_ids for r in licences.scan_licences(docs).collect()}
    assert found == {i: [name] for i, (_, name) in enumerate(cases)}


def test_fingerprints_tell_order_in_short_texts(spark):
    rows = []
    for n in range(40):
        words = [f"w{n}x{k}" for k in range(30)]
        rows.append((" ".join(words), " ".join(words[15:] + words[:15])))
    docs = spark.createDataFrame(rows, "one string, other string")
    like = docs.select(F.avg(fingerprint.likeness(
        fingerprint.component_hashes(F.col("one")), fingerprint.component_hashes(F.col("other"))))).first()[0]
    assert 0.2 < like < 0.5


def test_fingerprints_of_scripts_without_spaces(spark):
    pick = random.Random(8)
    rows = []
    for first, last in ((0x4E00, 0x9FFF), (0x0E01, 0x0E2E), (0x20000, 0x2A000)):
        text = "".join(chr(pick.randint(first, last)) for _ in range(400))
        rows.append((text, text[:200] + chr(first) + text[200:], text[200:] + text[:200], text[::-1]))
    docs = spark.createDataFrame(rows, "text string, edited string, moved string, reversed string")
    one = fingerprint.component_hashes(F.col("text"))
    for edited, moved, backwards in docs.select(*[fingerprint.likeness(one, fingerprint.component_hashes(F.col(n)))
                                                  for n in docs.columns[1:]]).collect():
        assert edited > 0.9 and edited > moved > backwards


def test_common_licence_notices(spark):
    free = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} General Public\n"
    free += "License as published by the Free Software Foundation; either version {2} of the License, or any later version."
    cases = [("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
             ("SPDX-License-Identifier: MIT", ["MIT"]), ("// SPDX-License-Identifier: GPL-2.0-only\nint x;", ["GPL-2.0"]),
             ("Distributed under the BSD 3-Clause License.", ["BSD-3-Clause"]), ("All code is under GPLv3.", ["GPL-3.0"]),
             (free.format("library", "Lesser", "2.1"), ["LGPL-2.1"]), (free.format("program", "Affero", "3"), ["AGPL-3.0"]),
             ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
             ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
             ("The text was dedicated to the public domain debate by its author in court", []),
             ("Read the paper under CC BY conditions of war", []), ("They met under the MIT dome.", [])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_licence_scans_take_linear_time(spark):
    for words in ("under license ", "this program is free software you can redistribute it ", "attribution cc by "):
        docs = spark.createDataFrame([(1, words * (1_000_000 // len(words)))], "doc_id long, text string")
        start = time.monotonic()
        assert licences.scan_licences(docs).first().licences == []
        assert time.monotonic() - start < 20


def test_every_text_with_letters_gets_a_learned_language(spark):
    rows = [(1, "the cat and the dog and the cow", "en"), (2, "le chat et le chien", "fr"), (3, "\u4e2d\u6587", None),
            (4, "\u00b2 \u00bd 7", "en"), (5, "the " * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("_predicted", F.lit(1))
    found = language.predict_languages(docs, language.fit_language_model(docs))
    assert found.columns == ["doc_id", "text", "lang", "_predicted", "lang_pred", "score"]
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "fr", 3: "en", 4: "und", 5: "en"}
