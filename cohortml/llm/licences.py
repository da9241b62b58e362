"""Licences recognised by the sentences of their notices.

A text is cut into sentences and lines; those that equal a known licence sentence
after normalisation become its identifier. A licence is found where the
identifiers stand in the order that its rule asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence notices, by identifier.
SENTENCES = {
    "ApacheUnder": "Licensed under the Apache License, Version 2.0",
    "ApacheYou": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "ApacheASF": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License")',
    "ApacheASFOnly": "The ASF licenses this file to You under the Apache License, Version 2.0",
    "ApacheComply": "you may not use this file except in compliance with the License",
    "ApacheCopy": "You may obtain a copy of the License at",
    "MITReleased": "Released under the MIT License",
    "MITUnder": "Licensed under the MIT License",
    "MITGrant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "MITNotice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "AsIs": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "ISCGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSDGrant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "BSDSource": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "BSDBinary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "BSDNames": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "ZlibAsIs": "This software is provided 'as-is', without any express or implied warranty",
    "ZlibGrant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
    "and to alter it and redistribute it freely, subject to the following restrictions",
    "BoostUnder": "Distributed under the Boost Software License, Version 1.0",
    "BoostUse": "Use, modification and distribution are subject to the Boost Software License, Version 1.0",
    "BoostGrant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
    'software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
    "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
    "third-parties to whom the Software is furnished to do so, all subject to the following",
    "GPL3Work": "This work is licensed under the GNU General Public License, version 3",
    "GPLWarranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "CCBY": "Licensed under CC BY 4.0",
    "CCBYSA": "Licensed under CC BY-SA 4.0",
    "CCBYNC": "Licensed under CC BY-NC 4.0",
    "CCBYWork": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CCBYSAWork": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CCBYNCWork": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "MPL2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC0Dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
    "neighboring rights to this software to the public domain worldwide",
    "CC0Copy": "You should have received a copy of the CC0 Public Domain Dedication along with this software",
    "CC0Work": "This work is licensed under CC0 1.0",
    "CC0Marked": "This work is marked with CC0 1.0 Universal",
    "UnlicenseReleased": "This is free and unencumbered software released into the public domain",
}

# GNU licences: short name, full name and versions.
GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)


def _gnu_notices() -> tuple[dict[str, str], list[tuple[str, str]]]:
    """Sentences and rules of the GNU notices.

    The version follows "Free Software Foundation" after a comma or, as a sentence
    of its own, after a semicolon; or it follows the licence's name.
    """
    sentences, rules = {}, []
    for short, name, versions in GNU:
        key = name.replace(" ", "")
        terms = f"you can redistribute it and/or modify it under the terms of the {name}"
        published = "as published by the Free Software Foundation"
        sentences[key] = f"{terms} {published}"
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            later, only = f"version {version} of the License, or (at your option) any later version", f"version {version} of the License"
            for end, ways in (("or-later", {"Either": f"either {later}", "Later": later}), ("only", {"Only": only, "JustOnly": f"only {only}"})):
                for way, said in ways.items():
                    sentences[f"Version{version}{way}"] = said
                    sentences[f"{key}{version}{way}"] = f"{terms} {published}, {said}"
                    rules += [(f"{spdx}-{end}", f"{key}+Version{version}{way}"), (f"{spdx}-{end}", f"{key}{version}{way}")]
            sentences[f"{key}{version}Named"] = f"{terms} version {version} {published}"
            rules.append((f"{spdx}-only", f"{key}{version}Named"))
    return sentences, rules


_GNU_SENTENCES, _GNU_RULES = _gnu_notices()
SENTENCES |= _GNU_SENTENCES

# Licence, then the identifiers in the order in which they must appear; a plus
# joins those with no other known sentence between them.
RULES = (
    ("Apache-2.0", "ApacheUnder"),
    ("Apache-2.0", "ApacheYou ApacheComply"),
    ("Apache-2.0", "ApacheASF ApacheComply"),
    ("Apache-2.0", "ApacheASFOnly"),
    ("MIT", "MITReleased"),
    ("MIT", "MITUnder"),
    ("MIT", "MITGrant MITNotice AsIs"),
    ("ISC", "ISCGrant"),
    ("BSD-3-Clause", "BSDGrant BSDSource BSDBinary BSDNames"),
    ("BSD-2-Clause", "BSDGrant BSDSource BSDBinary"),
    ("Zlib", "ZlibAsIs ZlibGrant"),
    ("BSL-1.0", "BoostUnder"),
    ("BSL-1.0", "BoostUse"),
    ("BSL-1.0", "BoostGrant"),
    ("GPL-3.0-only", "GPL3Work"),
    *_GNU_RULES,
    ("CC-BY-4.0", "CCBY"),
    ("CC-BY-4.0", "CCBYWork"),
    ("CC-BY-SA-4.0", "CCBYSA"),
    ("CC-BY-SA-4.0", "CCBYSAWork"),
    ("CC-BY-NC-4.0", "CCBYNC"),
    ("CC-BY-NC-4.0", "CCBYNCWork"),
    ("MPL-2.0", "MPL2"),
    ("CC0-1.0", "CC0Dedicated CC0Copy"),
    ("CC0-1.0", "CC0Work"),
    ("CC0-1.0", "CC0Marked"),
    ("Unlicense", "UnlicenseReleased"),
)
# A licence whose rule begins another's gives way to that one.
SUPERSEDED = {"BSD-2-Clause": "BSD-3-Clause"}
# Every known sentence holds one of these; other text need not be normalised.
KEYWORDS = ("licen", "permi", "warrant", "redistribut", "copyright", "contributors", "public domain", "cc0")

# The words around a holder's name, which may hold points, and what the known sentence has there.
HOLDER = (
    r"(?i)neither the names? of [^;:]{1,200}? nor the names of (?:its|their|any|the) contributors",
    "neither the name of the copyright holder nor the names of its contributors",
)
# A line that names licences by their identifiers, alone or in an expression.
DECLARED = "SPDX-License-Identifier:"

# Lines without letters or digits part paragraphs, such as a copyright line and a notice.
PARAGRAPH = r"\n[^\p{L}\p{N}\n]*(?=\n)"
# The point of "v. 2.0" ends no sentence.
SENTENCE_END = r"(?<=[.:;!?])(?<! v\.) |\x00"


def normalized(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _known(pieces: Column) -> Column:
    """Identifiers of the known sentences among ``pieces``, in their order."""
    table = F.create_map(*(x for name, s in SENTENCES.items() for x in (normalized(F.lit(s)), F.lit(name))))
    likely = F.filter(pieces, lambda p: F.lower(p).rlike("|".join(KEYWORDS)))
    return F.filter(F.transform(likely, lambda p: F.element_at(table, normalized(p))), lambda i: i.isNotNull())


def _declared(text: Column) -> Column:
    """Licences that identifier lines name; GPL-2.0 stands for GPL-2.0-only and GPL-2.0+ for GPL-2.0-or-later."""
    names = {name.lower(): name for name, _ in RULES}
    names |= {name.lower().removesuffix("-only"): name for name in names.values() if name.endswith("-only")}
    names |= {name.lower().replace("-or-later", "+"): name for name in names.values() if name.endswith("-or-later")}
    table = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    said = F.array_join(F.regexp_extract_all(text, F.lit(f"{DECLARED}([^\n]*)"), 1), " ")
    words = F.when(F.contains(text, F.lit(DECLARED)), F.regexp_extract_all(F.lower(said), F.lit("[a-z0-9.+-]+"), 0))
    found = F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.element_at(table, w))
    return F.filter(found, lambda n: n.isNotNull())


def _pattern(rule: str) -> str:
    return ".*".join(f" {part.replace('.', '[.]').replace('+', '  ')} " for part in rule.split())


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences that texts declare: ``doc_id``, ``sentences`` and ``licences``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``sentences``
    holds the identifiers found in whole sentences, across line breaks and comment
    marks, ``lines`` those of single lines. ``licences`` also holds those that an
    identifier line names; it is sorted, and empty where no rule applies. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    running = F.regexp_replace(F.regexp_replace(text, PARAGRAPH, "\0"), r"[\s*#/]+", " ")
    running = F.when(F.contains(running, F.lit("contributors")), F.regexp_replace(running, *HOLDER)).otherwise(running)
    found = docs.select(
        "doc_id",
        _known(F.split(running, SENTENCE_END)).alias("sentences"),
        _known(F.split(text, "\n")).alias("lines"),
        _declared(text).alias("declared"),
    )
    # Rules are matched within a row of this text: one for sentences, one for lines.
    order = F.concat_ws("\n", *(F.concat(F.lit(" "), F.array_join(c, "  "), F.lit(" ")) for c in ("sentences", "lines")))
    names = F.array(*(F.when(F.col("order").rlike(_pattern(rule)), F.lit(name)) for name, rule in RULES))
    licences = F.array_sort(F.array_distinct(F.concat("declared", F.filter(names, lambda n: n.isNotNull()))))
    for general, special in SUPERSEDED.items():
        licences = F.when(F.array_contains(licences, special), F.array_remove(licences, general)).otherwise(licences)
    return found.withColumn("order", order).select("doc_id", "sentences", "lines", licences.alias("licences"))
