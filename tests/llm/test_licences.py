"""Test licence detection on notices as they appear in files and web pages. Authors and years are fictitious."""

from jobloom.llm.licences import scan_licences
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    generate_prose,
    records,
)
from tests.support import physical_plan

BSD = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. */"""
ENDORSEMENT_CLAUSE = """3. Neither the name of the holder nor the names of its contributors may be
 *    used to endorse or promote products derived from this software."""
ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement: This product includes software by Example."""
ZLIB = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote it."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software to use it, all subject to the following:
The copyright notices in the Software and this entire statement, including the above license grant, must stay."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software to deal in it."""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."

LICENCES_BY_NOTICE = {
    "Released under the MIT License.": ["MIT"],
    "RELEASED UNDER THE MIT LICENCE!!": ["MIT"],
    "Some heading\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "// SPDX-License-Identifier: LGPL-2.1-only\nint main;": ["LGPL-2.1"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Ask us.": [
        "MPL-2.0"
    ],
    "It is free software; you can redistribute it and/or modify it under the terms of the GNU General Public\n"
    "License as published by the Free Software Foundation; either version 2 of the License.": [
        "GPL-2.0"
    ],
    "© 2020 Example, all rights reserved": ["All-Rights-Reserved"],
    "Released under the MIT License. Hello. Licensed under GPLv3. Bye. All rights reserved.": [
        "GPL-3.0",
        "MIT",
        "All-Rights-Reserved",
    ],
    BSD.format(""): ["BSD-2-Clause"],
    BSD.format(ENDORSEMENT_CLAUSE): ["BSD-3-Clause"],
    BSD.format(ADVERTISING_CLAUSE): ["BSD-4-Clause"],
    ZLIB: ["Zlib"],
    BOOST: ["BSL-1.0"],
    "// Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "The data is made available under the Open Database License (ODbL) v1.0.": [
        "ODbL-1.0"
    ],
    "Licensed under the EUPL, Version 1.2. The photo is licensed under CC BY 2.5.": [
        "EUPL-1.2",
        "CC-BY-2.5",
    ],
    f"# {MIT_GRANT}\n#\n# {MIT_NOTICE}": ["MIT"],
    f"{MIT_NOTICE} {MIT_GRANT}": [],
    f"{MIT_GRANT} But pay first. {MIT_NOTICE}": [],
    "This is not licensed under the MIT License. I like the Apache License.": [],
    f"{generate_prose(1, 30_000)}.\nLicensed under CC0.": ["CC0-1.0"],
}


def test_detects_licences_by_sentence_sequence(spark):
    scanned_df = scan_licences(
        create_documents_df(spark, list(enumerate(LICENCES_BY_NOTICE)))
    )
    scans_by_text = {row["text"]: row["licence"] for row in records(scanned_df)}
    assert {
        text: scan["licences"] for text, scan in scans_by_text.items()
    } == LICENCES_BY_NOTICE
    assert scans_by_text["Licensed under CC BY-NC 4.0."]["terms"] == "non-commercial"
    assert scans_by_text[f"{MIT_NOTICE} {MIT_GRANT}"]["sentences"] == [
        "mit-notice",
        "mit-grant",
    ]
    assert "Python" not in physical_plan(scanned_df)


def test_edge_case_documents_have_no_licence(documents, no_documents, rows):
    results = records(scan_licences(documents))
    empty_scan = {"licence": None, "terms": None, "licences": [], "sentences": []}
    assert [row["licence"] for row in results] == [empty_scan] * len(rows)
    assert preserves_extra_columns(results)
    assert not records(scan_licences(no_documents))
