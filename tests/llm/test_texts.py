"""Decontamination, licences, fingerprints, perspectives, mixing and records on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliocast.llm import decontamination, licences, perspectives, spot_signatures
from heliocast.llm.mixing import mix_sources, source_targets
from heliocast.llm.token_records import _Encoder, frame, records, write_token_records
from heliocast.session import scratch_path


def docs(spark, rows):
    return spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, id string")


@pytest.mark.parametrize("block", [20_000_000, 50])
def test_benchmark_hits_are_mapped_to_the_text(spark, block):
    long = "Ünder the Old oak, twelve grey owls were counting 12 stars until dawn"
    items = spark.createDataFrame([(7, long), (8, "short one"), (9, None), (None, "nameless item")],
                                  "item_id long, text string")
    texts = {1: f"x {long.upper().replace('Ü', 'Ü')}! y", 2: "a SHORT -- one", 3: "shorter one", 4: None, 5: "",
             6: "under the old oak twelve", 7: "é nameless (item)"}
    found = decontamination.benchmark_hits(docs(spark, texts.items()), items, block=block).collect()
    got = {r["doc_id"]: (r["items"], " ".join(texts[r["doc_id"]][w["begin"]:w["end"]] for w in r["words"]))
           for r in found}
    assert got[1][0] == ["7"] and len(got[1][1].split()) == 13
    assert got[2] == (["8"], "SHORT one") and got[7] == ([], "nameless item")
    assert all(got[i] == ([], "") for i in (3, 4, 5, 6))


def test_licence_rules_need_their_sentences_in_order(spark):
    text = {name: s for s, name in licences.SENTENCES.items()}
    bsd = [text[n].capitalize() for n in ("BsdPermission", "BsdSource", "BsdBinary", "BsdEndorse")]
    rows = {1: ". ".join(bsd) + ".", 2: ":\n".join(bsd[:3]), 3: ". ".join(reversed(bsd[:3])),
            4: "Fine words\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.",
            5: "Licensed under CC BY-NC 4.0.", 6: None, 7: "", 8: "no license at all"}
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs(spark, rows.items())).collect()}
    assert got == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: [], 4: ["Apache-2.0", "MIT"],
                   5: ["CC-BY-NC-4.0"], 6: [], 7: [], 8: []}


# Licence notices as their publishers word and wrap them; names and years are made up.
NOTICES = {
    "Apache-2.0": """
/*
 * Copyright 2020 Ann Example
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 */""",
    "GPL-3-or-later": """
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "GPL-2-or-later": """
# Example 7 is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.""",
    "LGPL-2.1-or-later": """
    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3-or-later": """
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published
    by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "MPL-2.0": """
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "ISC": """Copyright (c) 2020, Ann Example

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "CC0-1.0": """To the extent possible under law, the person who associated CC0 with this work
has waived all copyright and related or neighboring rights to this work.""",
    "MIT": """MIT License

Copyright (c) 2020 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD-3-Clause": """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain
   the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}


def test_official_notices_are_recognised(spark):
    rows = [*enumerate(NOTICES.values()), (100, "\n\n".join(NOTICES.values())), (101, "It is not released under the MIT License.")]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs(spark, rows)).collect()}
    assert {name: got[i] for i, name in enumerate(NOTICES)} == {name: [name] for name in NOTICES}
    assert sorted(got[100]) == sorted(NOTICES) and got[101] == []


def test_fingerprints_follow_common_words(spark):
    rows = {1: "The quick brown fox of a red house ran", 2: "the QUICK brown fox, of a red house ran!", 3: None,
            600: "", 601: "the the of", 5000: "one " * 3000}
    got = {r["doc_id"]: r for r in spot_signatures.fingerprint_edits(docs(spark, rows.items())).collect()}
    assert got[1]["fingerprint"] == got[2]["fingerprint"] != "" and got[1]["near_next"] == 1.0
    assert got[601]["fingerprint"] == "" and got[600]["near_next"] == 1.0
    order = sorted(rows)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = rows[i] or "", rows[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert spot_signatures.fingerprint_edits(docs(spark, [])).count() == 0


def test_fingerprints_cover_texts_without_common_words(spark):
    rng = random.Random(5)
    words = [f"слово{rng.randrange(500)}" for _ in range(300)]
    other = words[:150] + [f"другое{rng.randrange(500)}" for _ in range(150)]
    close = [*words[:150], "иначе", *words[151:]]
    found = docs(spark, [(i, " ".join(w)) for i, w in enumerate([words, other, close])]).select(
        "doc_id", spot_signatures.signatures(F.col("text")).alias("found"))
    a, b = found.where("doc_id = 0").withColumnRenamed("found", "a"), found.where("doc_id > 0")
    pairs = a.select("a").crossJoin(b).select("doc_id", spot_signatures.likeness(F.col("a"), F.col("found")))
    got = dict(map(tuple, pairs.collect()))
    assert 0.2 < got[1] < 0.5 and 0.9 < got[2] <= 1  # 1/3 and 0.98 by all chains of three words


def test_similar_fingerprints_match_all_pairs(spark):
    rng = random.Random(1)
    sets = {i: sorted(rng.sample(range(60), rng.randrange(20, 50))) for i in range(60)}
    for i in range(60, 90):
        sets[i] = sorted(set(sets[i - 60]) ^ set(rng.sample(range(60), 4)))
    prints = spark.createDataFrame(list(sets.items()), "doc_id long, signatures array<int>")
    got = {(r["a"], r["b"]) for r in spot_signatures.similar_pairs(prints, 0.75).collect()}
    want = {(a, b) for a in sets for b in sets if a < b
            and len(set(sets[a]) & set(sets[b])) >= 0.75 * len(set(sets[a]) | set(sets[b]))}
    assert got == want


def test_every_speaker_gets_a_view(spark):
    # Chat turns made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"),
             (1, 4, None, "?"), (2, 600, "ann", "late"), (2, 1, "ann", "early")]
    got = perspectives.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    views = {(r["conv_id"], r["assistant"], r["part"]): r for r in got}
    assert set(views) == {(1, "ann", 0), (1, "bob", 0), (2, "ann", 0), (2, "ann", 1)}
    ann = views[1, "ann", 0]
    assert ann["text"] == "".join(s["text"] for s in ann["segments"])
    assert [s["text"] for s in ann["segments"] if s["train"]] == ["Hi<|im_end|>\n", "Bye<|im_end|>\n"]
    assert "<|im_start|>user name=bob\n<|im_end|>" in ann["text"]
    assert "<|im_start|>user name=ann\nHi" in views[1, "bob", 0]["text"]


def test_crowded_conversations_come_in_parts(spark):
    # Chat turns made up for this test: repeated and missing turn numbers, and no conversation.
    turns = [(None, i % 3, "ann", f"a{i:02}") for i in range(25)] + [(1, None, "bob", f"b{i:02}") for i in range(9)]
    turns += [(1, i, "bob", f"c{i:02}") for i in range(12)] + [(2, i, "ann", f"d{i:02}") for i in range(6)]
    got = perspectives.rotate_perspectives(spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"), turns_per_part=4).orderBy("part").collect()
    assert max(r["n_turns"] for r in got) <= 4
    for conv in (None, 1, 2):
        mine = [r for r in got if r["conv_id"] == conv]
        assert [r["part"] for r in mine] == list(range(len(mine)))
        said = [s["text"].removesuffix("<|im_end|>\n") for r in mine for s in r["segments"] if s["train"]]
        order = sorted((-1 if t is None else t, text) for c, t, _, text in turns if c == conv)
        assert said == [text for _, text in order]


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 500)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes, (1, 2, 3), 3.0).collect()}
    assert got["a"] == got["c"] == 30 and sum(got.values()) == pytest.approx(1520)
    assert got["b"] == pytest.approx(2 * got[None])


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "b"), (902, "w", "b"), (902, "w", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mix_sources(t).collect())) for t in (table, table.repartition(7)))
    assert first == again and len(first) == len(rows)
    taken = {}
    for _, size, source_size, target, words, _ in first:
        assert words <= 3 * size
        taken[source_size, target] = taken.get((source_size, target), 0) + words
    assert all(abs(words - target) <= 0.01 * target for (_, target), words in taken.items())
    assert mix_sources(table.limit(0)).count() == 0


def test_mix_prefers_long_documents_and_tells_repeated_ids_apart(spark):
    rows = [(None, f"w{i} " + "w " * (99 if i % 6 == 0 else 19), "a") for i in range(1800)] + [(1, "w " * 60000, "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted((r["size"], r["text"], r["taken"]) for r in mix_sources(
        t, weights=(1, 3), typical=50, keep=["text"]).collect()) for t in (table, table.repartition(7)))
    assert first == again
    share = {size: sum(t > 0 for s, _, t in first if s == size) / sum(s == size for s, _, t in first)
             for size in (20, 100)}
    assert 0.3 < share[20] < 0.46 and 0.52 < share[100] < 0.7, share


def test_token_records_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    odd = ["".join(rng.choice(["a", "B'll", " ", " ", "\n", "\t", "é", "7", " ", "!", "<|endoftext|>"])
                   for _ in range(rng.randrange(30))) for _ in range(300)]
    rows = list(enumerate([None, "", "word " * 5000, *odd]))
    rng.shuffle(rows)
    out = scratch_path(spark, "records_test")
    got = write_token_records(docs(spark, rows), out, path, file_bytes=50_000).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    files = {r["path"]: bytes(r["content"]) for r in spark.read.format("binaryFile").load(f"{out}/records").collect()}
    for r, (i, text) in zip(got, sorted(rows, key=lambda x: x[0]), strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        piece = files[r["file"]][r["offset"]:r["offset"] + r["length"]]
        (_, _, doc_id, ids), = records(piece)
        assert (doc_id, r["start"], ids.tolist()) == (i, start, want), text
        start += len(want)


def test_words_skip_the_search_for_units(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, searched, encode = _Encoder(path), [], _Encoder._encode
    monkeypatch.setattr(_Encoder, "_encode", lambda self, texts: searched.extend(texts) or encode(self, texts))
    texts = ["Twelve owls, élan!?\nowls... owls", "owls\nOwls 12's"]
    got = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)]
    assert got == [Tokenizer.from_file(path).encode(t).ids for t in texts]
    assert not any("wl" in text for text in searched)


def test_encoded_pieces_are_forgotten_in_time():
    encoder = _Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k in range(6):
        encoder.encode([" ".join(f"{k}x{i}" for i in range(60_000))])
    assert len(encoder.pieces) + len(encoder.older) < 250_000


def test_lines_before_an_added_token_are_encoded_whole():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "an end\n\n<|endoftext|>a start"
    assert np.frombuffer(_Encoder(path).encode([text])[0], "<u2").tolist() == Tokenizer.from_file(path).encode(text).ids


def test_damaged_record_is_noticed():
    record = bytearray(frame(5, np.arange(9, dtype="<u2").tobytes(), 2) + b"\n")
    record[20] ^= 1
    with pytest.raises(ValueError):
        list(records(bytes(record)))
