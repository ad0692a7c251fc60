"""Licence notices in texts, recognised by the sentences they are made of.

A text is normalised to lower-case words, in which known licence sentences are looked up wherever
a sentence or a line begins. The identifiers found, in order, are then matched against ordered
licence rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FREE = "<name> is free software you can redistribute it and or modify it under the terms of the gnu "
_LATER = (" as published by the free software foundation either <v> of the license or at your option any "
          "later version")
_ONLY = " <v> as published by the free software foundation"
_CC = "licensed under a creative commons attribution "

# Short names of licences and the sentence identifier of naming one.
SHORT_NAMES = {
    "apache <v>": "ApacheNotice", "mit": "MitName", "isc": "IscName", "zlib": "ZlibName", "unlicense": "Unlicense",
    "0bsd": "Bsd0Name", "bsd 2 clause": "Bsd2Name", "bsd 3 clause": "Bsd3Name", "bsd 4 clause": "Bsd4Name",
    "gpl <v>": "GplName", "gpl <v> only": "GplName", "gpl <v> or later": "GplOrLater",
    "lgpl <v>": "LgplName", "lgpl <v> only": "LgplName", "lgpl <v> or later": "LgplOrLater",
    "agpl <v>": "AgplName", "agpl <v> only": "AgplName", "agpl <v> or later": "AgplOrLater",
    "mpl <v>": "Mpl", "epl <v>": "Epl", "eupl <v>": "Eupl", "bsl <v>": "Boost", "artistic <v>": "Artistic",
    "cc0 <v>": "Cc0", "cc by <v>": "CcBy", "cc by sa <v>": "CcBySa", "cc by nc <v>": "CcByNc",
    "cc by nd <v>": "CcByNd", "cc by nc sa <v>": "CcByNcSa", "cc by nc nd <v>": "CcByNcNd",
}
# Full names of licences, as in titles and notices.
FULL_NAMES = {
    "apache license <v>": "ApacheNotice",
    "bsd 2 clause license": "Bsd2Name",
    "bsd 3 clause license": "Bsd3Name",
    "gnu general public license <v>": "GplName",
    "gnu general public license <v> or later": "GplOrLater",
    "gnu lesser general public license <v>": "LgplName",
    "gnu lesser general public license <v> or later": "LgplOrLater",
    "gnu affero general public license <v>": "AgplName",
    "gnu affero general public license <v> or later": "AgplOrLater",
    "mozilla public license <v>": "Mpl",
    "eclipse public license <v>": "Epl",
    "european union public licence <v>": "Eupl",
    "boost software license <v>": "Boost",
    "artistic license <v>": "Artistic",
}

# Known sentences in lower case, without punctuation. <v> stands for a version number, with or
# without the word "version", <name> for a few words and <end> for the end of a line or sentence.
# More may follow on a known sentence without <end>.
SENTENCES = {
    "you may not use this file except in compliance with the license": "ApacheCompliance",
    "you may obtain a copy of the license at": "ApacheCopy",
    "licensed under the mit license": "MitName",
    "mit license<end>": "MitName",
    "the mit license<end>": "MitName",
    "the mit license mit<end>": "MitName",
    "isc license<end>": "IscName",
    "zlib license<end>": "ZlibName",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including "
    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to "
    "the following conditions": "MitPermission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "MitNotice",
    "the above copyright notice and this permission notice including the next paragraph shall be included in "
    "all copies or substantial portions of the software": "MitNotice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all "
    "copies": "IscPermission",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "BsdPermission",
    "redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "BsdBinary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "BsdAdvertising",
    "neither the name of <name> nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission": "BsdEndorse",
    _FREE + "general public license" + _LATER: "GplOrLater",
    _FREE + "lesser general public license" + _LATER: "LgplOrLater",
    _FREE + "library general public license" + _LATER: "LgplOrLater",
    _FREE + "affero general public license" + _LATER: "AgplOrLater",
    _FREE + "general public license" + _ONLY: "GplName",
    _FREE + "lesser general public license" + _ONLY: "LgplName",
    _FREE + "affero general public license" + _ONLY: "AgplName",
    _CC + "<v> international license": "CcBy",
    _CC + "sharealike <v> international license": "CcBySa",
    _CC + "noncommercial <v> international license": "CcByNc",
    _CC + "noderivatives <v> international license": "CcByNd",
    _CC + "noncommercial sharealike <v> international license": "CcByNcSa",
    _CC + "noncommercial noderivatives <v> international license": "CcByNcNd",
    "to the extent possible under law <name> waived all copyright and related or neighboring rights to": "Cc0Waiver",
    "to the extent possible under law <name> dedicated all copyright and related and neighboring rights "
    "to": "Cc0Waiver",
    "this source code form is subject to the terms of the mozilla public license <v>": "Mpl",
    "this program and the accompanying materials are made available under the terms of the eclipse public "
    "license <v>": "Epl",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
    "and accompanying documentation covered by this license": "BoostPermission",
    "permission is granted to anyone to use this software for any purpose including commercial applications and "
    "to alter it and redistribute it freely": "ZlibPermission",
    **{f"spdx license identifier {name}": sentence for name, sentence in SHORT_NAMES.items()},
    **{f"licensed under {name}": sentence for name, sentence in (SHORT_NAMES | FULL_NAMES).items()},
    **{f"licensed under gnu {name}": sentence for name, sentence in SHORT_NAMES.items() if "gpl" in name},
    **FULL_NAMES,
}
# Sentence sequences and the licences that they mean. Earlier rules win; <v> as in the first sentence.
RULES = [
    (["ApacheNotice", "ApacheCompliance", "ApacheCopy"], "Apache-<v>"),
    (["ApacheNotice"], "Apache-<v>"),
    (["MitPermission", "MitNotice"], "MIT"),
    (["MitName"], "MIT"),
    (["IscPermission"], "ISC"),
    (["IscName"], "ISC"),
    (["BsdPermission", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorse"], "BSD-4-Clause"),
    (["BsdPermission", "BsdSource", "BsdBinary", "BsdEndorse"], "BSD-3-Clause"),
    (["BsdPermission", "BsdSource", "BsdBinary"], "BSD-2-Clause"),
    (["Bsd4Name"], "BSD-4-Clause"),
    (["Bsd3Name"], "BSD-3-Clause"),
    (["Bsd2Name"], "BSD-2-Clause"),
    (["Bsd0Name"], "0BSD"),
    (["AgplOrLater"], "AGPL-<v>-or-later"),
    (["AgplName"], "AGPL-<v>"),
    (["LgplOrLater"], "LGPL-<v>-or-later"),
    (["LgplName"], "LGPL-<v>"),
    (["GplOrLater"], "GPL-<v>-or-later"),
    (["GplName"], "GPL-<v>"),
    (["CcByNcNd"], "CC-BY-NC-ND-<v>"),
    (["CcByNcSa"], "CC-BY-NC-SA-<v>"),
    (["CcByNd"], "CC-BY-ND-<v>"),
    (["CcByNc"], "CC-BY-NC-<v>"),
    (["CcBySa"], "CC-BY-SA-<v>"),
    (["CcBy"], "CC-BY-<v>"),
    (["Cc0"], "CC0-<v>"),
    (["Cc0Waiver"], "CC0-1.0"),
    (["Mpl"], "MPL-<v>"),
    (["Epl"], "EPL-<v>"),
    (["Eupl"], "EUPL-<v>"),
    (["Boost"], "BSL-<v>"),
    (["BoostPermission"], "BSL-1.0"),
    (["Artistic"], "Artistic-<v>"),
    (["Unlicense"], "Unlicense"),
    (["ZlibPermission"], "Zlib"),
    (["ZlibName"], "Zlib"),
]
_POINT = "\ue000"  # a full stop within a number
_NUMBER = rf"[0-9]+(?:{_POINT}[0-9]+)*"


def _pattern(sentence: str) -> str:
    """A known sentence as a regular expression over normalised text."""
    found = re.sub("^licensed under ", r"(?:this \\S+ is )?(?:licensed|released|distributed|available) under "
                   "(?:the )?(?:terms of the )?", sentence).replace("<end>", r"(?![^\n])")
    found = found.replace("and or ", "and (?:or )?").replace("<v>", f"(?:version |v ?)?{_NUMBER}")
    return found.replace("<name>", r"(?:\S+ ){0,11}?\S+").replace(" ", r"\s")


def normalised(text: Column) -> Column:
    """Lower-case words parted by blanks, or by line breaks where a line or sentence may begin."""
    low = F.regexp_replace(F.lower(text), r"(?<=[0-9])\.(?=[0-9])", _POINT)
    ends = F.regexp_replace(low, r"[.;:!?)](?=\s)", "\n")
    plain = F.regexp_replace(ends, rf"[^\p{{L}}\p{{N}}{_POINT}\n]+", " ")
    return F.trim(F.regexp_replace(plain, r" ?\n[ \n]*", "\n"))


def sentence_ids(text: Column) -> Column:
    """Known licence sentences of a text in order, each as ``Identifier@version``."""
    known = sorted(((_pattern(s), name) for s, name in SENTENCES.items()), key=lambda k: -len(k[0]))
    anywhere = rf"(?<![^\n])(?:{'|'.join(p for p, _ in known)})(?!\S)"
    likely = text.rlike("(?i)licen[cs]|copyright|permission|permitted|redistribut|free software|public domain")

    def identify(sentence: Column) -> Column:
        name = F.coalesce(*[F.when(sentence.rlike(f"^(?:{p})$"), name) for p, name in known])
        version = F.regexp_extract(sentence, rf"(?s)^.*\sv?({_NUMBER})(?!\S)", 1)
        return F.concat(name, F.lit("@"), F.replace(version, F.lit(_POINT), F.lit(".")))

    found = F.regexp_extract_all(normalised(text), F.lit(anywhere), F.lit(0))
    return F.when(likely, F.transform(found, identify))


def match_rules(ids: Column) -> Column:
    """Licences named by a sequence of sentence identifiers, in the order of the rules.

    A rule takes the sentences that it matches, so no later rule sees them.
    """
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    found = []

    def named(licence: str, versions: Column) -> Column:
        return F.transform(versions, lambda v: F.replace(F.lit(licence), F.lit("<v>"), v))

    for (first, *others), licence in RULES:
        pattern = f" {first}@([0-9.]*) " + "".join(f" {name}@[0-9.]* " for name in others)
        found.append(named(licence, F.regexp_extract_all(line, F.lit(pattern), F.lit(1))))
        line = F.regexp_replace(line, pattern, " | ")
    return F.array_distinct(F.flatten(F.array(*found)))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its licence ``sentences`` and the ``licences`` they amount to.

    Known sentences that fit no rule show in ``sentences`` alone. NULL texts have neither.
    """
    found = F.coalesce(sentence_ids(F.col(text_col)), F.array().cast("array<string>"))
    rows = docs.select(F.col(id_col).alias("id"), found.alias("sentences"))
    none = F.array().cast("array<string>")
    return rows.select(
        F.col("id").alias(id_col), "sentences",
        F.when(F.size("sentences") > 0, match_rules(F.col("sentences"))).otherwise(none).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every text of the ``documents`` table."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
