"""License scans on planted notices."""

from demandspark.llm.license_texts import TEMPLATES
from demandspark.llm.licenses import align, scan


def test_alignment():
    template = list(range(10))
    assert align(template, [90, 91, *template, 92], 0) == (10, 2, 12)
    assert align(template, [90, *template[:5], 77, *template[5:], 92], 0) == (10, 1, 12)  # a word put in
    assert align(template, [*template[:4], *template[6:], 92], 0) == (8, 0, 8)            # two left out
    assert align(template, [], 0) == align([], template, 0) == (0, 0, 0)


def test_planted_notices(spark):
    full = TEMPLATES["MIT"][2]
    changed = full.replace("associated\n", "").replace("without limitation", "with no limit")
    apache = TEMPLATES["Apache-2.0"][1]
    prose = "nothing of the kind is said in this text, which is free of charge to any reader " * 5
    rows = [(1, f"é {prose}\nReleased under the MIT license!\n", 0), (2, prose, 0), (3, prose + changed.upper() + prose, 0),
            (4, f"{apache}\n{full}", 0), (5, None, 0), (6, "", 0), (7, "Released under", 0), (None, "licensed under the mit license", 0),
            (8, full[:len(full) // 2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = {(r.doc_id, r.license, r.template): r for r in scan(docs).collect()}
    assert set(got) == {(1, "MIT", 0), (3, "MIT", 2), (4, "Apache-2.0", 1), (4, "MIT", 2), (None, "MIT", 1)}
    one, three = got[1, "MIT", 0], got[3, "MIT", 2]
    assert rows[0][1][one.start:one.end] == "Released under the MIT license" and one.coverage == 1
    assert three.start == len(prose) and 0.9 < three.coverage < 1
    assert scan(docs.limit(0)).count() == 0


def test_the_license_with_all_conditions_wins(spark):
    library = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License,
        or (at your option) any later version."""
    work = "This work is licensed under a Creative Commons Attribution"
    notices = [
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-NC-SA 3.0.", "CC-BY-NC-SA-3.0"), ("Licensed under CC BY-ND.", "CC-BY-ND"),
        (f"{work} 4.0 International License.", "CC-BY-4.0"), (f"{work}-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
        (f"{work}-NonCommercial-NoDerivatives 4.0 International License.", "CC-BY-NC-ND-4.0"),
        (f"{work}-Noncommercial-Share Alike 3.0 Unported License.", "CC-BY-NC-SA-3.0"),
        (library, "LGPL-2.1"), (library.replace("library", "program").replace("Lesser ", "").replace("2.1", "2"), "GPL-2.0"),
        (library.replace("library", "program").replace("Lesser", "Affero").replace("2.1", "3"), "AGPL-3.0"),
        (TEMPLATES["BSD-2-Clause"][0], "BSD-2-Clause"), (TEMPLATES["BSD-3-Clause"][-1], "BSD-3-Clause"),
        ("Licensed under the GPL License.", "LicenseRef-GPL"), ("Licensed under the GPL.", "LicenseRef-GPL"),
        ("Licensed under the GPL v2.", "GPL-2.0"), ("Released under the GNU General Public License.", "LicenseRef-GPL"),
        ("Licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("Licensed under the Mozilla Public License 2.0.", "MPL-2.0"), ("Released under the Eclipse Public License 2.0", "EPL-2.0"),
        ("Licensed under the Boost Software License, Version 1.0.", "BSL-1.0"), ("Licensed under the ISC License.", "ISC"),
        # Whatever stands around it, the shortest notice is found.
        *((f"word{i} Acme{i}. All rights reserved. Page{i} of {i}", "LicenseRef-All-Rights-Reserved") for i in range(20)),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    got = [(r.doc_id, r.license, r.coverage > 0.9) for r in scan(docs).collect()]
    assert sorted(got) == [(i, name, True) for i, (_, name) in enumerate(notices)]
