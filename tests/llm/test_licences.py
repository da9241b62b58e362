"""Licences by the order of known sentences."""

from cohortml.llm.licences import KEYWORDS, RULES, SENTENCES, find_licences


def test_rules_and_keywords_are_consistent():
    assert all(any(k in s.lower() for k in KEYWORDS) for s in SENTENCES.values())
    assert {i for _, rule in RULES for i in rule.replace("+", " ").split()} <= set(SENTENCES)


def test_notices(spark):
    said = SENTENCES
    bsd = [said["BSDGrant"] + ":", said["BSDSource"] + ".", said["BSDBinary"] + "."]
    wrapped = " * " + said["MITGrant"].replace(" of this", "\n * of this") + ":\n *\n * " + said["MITNotice"] + ".\n * " + said["AsIs"] + "."
    cases = {
        "Some words without an end\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Prose. Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        wrapped: ["MIT"],
        "\n".join(bsd): ["BSD-2-Clause"],
        "\n".join([*bsd, said["BSDNames"] + "."]): ["BSD-3-Clause"],
        "\n".join(reversed(bsd)): [],
        "He said it is licensed under the Apache License, Version 2.0, or so.": [],
        "": [],
        None: [],
        "licence " * 20_000: [],
    }
    rows = [(i, t, "x") for i, t in enumerate(cases)]
    got = {r.doc_id: r.licences for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string, lines string")).collect()}
    assert got == dict(enumerate(cases.values()))


def gnu(name, version, mark=";"):
    return (
        f"Copyright (C) 2020 A. Author\n\nThis program is free software{mark} you can redistribute it and/or\nmodify it under the terms of the "
        f"{name}\nas published by the Free Software Foundation{mark.replace(':', ',')} {version}.\n\nThis program is distributed in the hope"
    )


def test_published_headers(spark):
    later = "either version {} of the\nLicense, or (at your option) any later version".format
    said = SENTENCES
    bsd = f"Copyright (c) 2020, A. Author\n\n{said['BSDGrant']}:\n\n1. {said['BSDSource']}.\n2. {said['BSDBinary']}.\n"
    cases = {
        gnu("GNU General Public License", later("2")): ["GPL-2.0-or-later"],
        gnu("GNU General Public License", "version 2 of the License"): ["GPL-2.0-only"],
        gnu("GNU General Public License version 2", "x"): ["GPL-2.0-only"],
        gnu("GNU General Public License", later("3"), ":"): ["GPL-3.0-or-later"],
        gnu("GNU Library General Public License", later("2")): ["LGPL-2.0-or-later"],
        gnu("GNU Lesser General Public License", later("2.1")): ["LGPL-2.1-or-later"],
        gnu("GNU Lesser General Public License", later("3"), ":"): ["LGPL-3.0-or-later"],
        gnu("GNU Affero General Public License", later("3"), ":"): ["AGPL-3.0-or-later"],
        gnu("GNU General Public License", later("2")) + ".\n" + gnu("GNU Lesser General Public License", later("3")): ["GPL-2.0-or-later", "LGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "Written in 2020 by A. Author\n\nTo the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights "
        "to this software to the public domain\nworldwide. This software is distributed without any warranty.\n\nYou should have received a copy of the "
        "CC0 Public Domain Dedication along with\nthis software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy": ["Unlicense"],
        'Copyright 2020 A. Author\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance '
        "with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0": ["Apache-2.0"],
        f"MIT License\n\nCopyright (c) 2020 A. Author\n\n{said['MITGrant']}:\n\n{said['MITNotice']}.\n\n{said['AsIs']}.": ["MIT"],
        f"Copyright (c) 2020 A. Author\n\n{said['ISCGrant']}.": ["ISC"],
        bsd: ["BSD-2-Clause"],
        f"{bsd}3. {said['BSDNames']}.": ["BSD-3-Clause"],
        f"{bsd}3. {said['BSDNames'].replace('the copyright holder', 'the University')}.": ["BSD-3-Clause"],
        f"{bsd}* {said['BSDNames'].replace('the copyright holder', 'A. Author, Inc.')}.": ["BSD-3-Clause"],
        "Licensed to the Apache Software Foundation (ASF) under one or more\ncontributor license agreements. See the NOTICE file distributed with\n"
        "this work for additional information regarding copyright ownership.\nThe ASF licenses this file to You under the Apache License, Version 2.0\n"
        '(the "License"); you may not use this file except in compliance with\nthe License. You may obtain a copy of the License at': ["Apache-2.0"],
        "The ASF licenses this file to You under the Apache License, Version 2.0": ["Apache-2.0"],
        "Copyright (c) 2020 A. Author\n\nThis software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be "
        "held liable for any damages\narising from the use of this software.\n\nPermission is granted to anyone to use this software for any purpose,\n"
        "including commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin": ["Zlib"],
        "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt or copy at\n"
        "https://www.boost.org/LICENSE_1_0.txt)": ["BSL-1.0"],
        f"Boost Software License - Version 1.0 - August 17th, 2003\n\n{said['BoostGrant']}:\n\nThe copyright notices": ["BSL-1.0"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: (GPL-2.0+ OR BSD-2-Clause)\nint x;": ["BSD-2-Clause", "GPL-2.0-or-later"],
        "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": ["GPL-2.0-only"],
        "Every file has an SPDX-License-Identifier: line.": [],
    }
    # As plain text, and as a comment.
    texts = [(2 * i + k, t if k == 0 else "/*\n * " + t.replace("\n", "\n * ") + "\n */") for i, t in enumerate(cases) for k in (0, 1)]
    got = {r.doc_id: r.licences for r in find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, (text, licences) in enumerate(cases.items()):
        assert got[2 * i] == got[2 * i + 1] == licences, text


def test_every_sentence_is_found_alone(spark):
    rows = [(i, f"Some words.\n{s}.\nMore words.") for i, s in enumerate(SENTENCES.values())]
    got = {r.doc_id: r.sentences for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, name in enumerate(SENTENCES)}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
