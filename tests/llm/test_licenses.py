"""All license notices in this module are synthetic test data and do not grant any license."""

import random
import textwrap

import pytest

from feedmend.llm import jobs
from feedmend.llm.license_templates import SPDX_TAG, TEMPLATES, LicenseTemplate
from feedmend.llm.licenses import LicenseScanner, TemplateSet, scan_licenses
from tests.llm.corpora import to_multiset, edge_case_rows, generate_text, table

SCANNER = LicenseScanner(TEMPLATES)
TEXT_TEMPLATES = [template for template in TEMPLATES if template != SPDX_TAG]

SAMPLE_LINES = {
    "All rights reserved": "All-Rights-Reserved",
    "under the Apache License, Version 2.0": "Apache-2.0",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the GNU General Public License, version 3": "GPL-3.0",
    "under the MIT License": "MIT",
}


def licenses(text):
    return [notice.license for notice in SCANNER.notices(text)]


def test_sample_licenses_match_substring_search(spark, sample_dir, sample_rows):
    expected = {
        doc_id: ",".join(name for line, name in SAMPLE_LINES.items() if line in text)
        for doc_id, text in sample_rows
    }
    assert len(set(expected.values())) > 5
    assert {
        row.doc_id: row.licenses
        for row in jobs.declared_licenses(spark, sample_dir).collect()
    } == expected


@pytest.mark.parametrize("filler", [0, 5, 300])
def test_detects_every_template_inside_a_block_comment(filler):
    for i, template in enumerate(TEXT_TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.wording, 40), " * ")
        assert licenses(
            f"{generate_text(i, filler)}\n{comment}\n{generate_text(i + 1, filler)}"
        ) == [template.license]


def test_compression_ranks_matching_template_first_and_ignores_prose():
    templates = TemplateSet(TEMPLATES)
    best_index, saving = templates.rank(
        f"{generate_text(1)} under the apache license version 2 {generate_text(2)}".split()
    )[0]
    assert TEMPLATES[best_index].license == "Apache-2.0" and saving > 0.5
    assert templates.rank(generate_text(1).split()) == []


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
        "This isn't under the MIT License",
        "It is no longer under the MIT License.",
        "// The manual may not be copied or\n// changed under the terms of the GNU General Public License, version 3",
        "It is neither under the MIT License nor under GPLv3.",
        "It was never released under the\nGNU General Public License, version 3",
        "Use the SPDX-License-Identifier tag.",
        "under the GNU Library General Public License, version 2",
        "She lost her driving licence, and all seats were reserved.",
        "Permission is not hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
)
def test_ignores_negated_notices_and_near_matches(text):
    assert licenses(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Do not copy. All rights reserved.", "All-Rights-Reserved"),
        ("Not for resale. All rights reserved.", "All-Rights-Reserved"),
        ("DO NOT COPY ALL RIGHTS RESERVED", "All-Rights-Reserved"),
        ("Generated file, do not edit.\nSPDX-License-Identifier: GPL-3.0", "GPL-3.0"),
        ("# do not edit\n# Licensed under the MIT License", "MIT"),
        (
            "You may not use this file except under the Apache License, Version 2.0",
            "Apache-2.0",
        ),
        ("It is not under the MIT License but under the GPL v2.", "GPL-2.0"),
        ("License: MIT", "MIT"),
        ("License: MIT-0", "MIT-0"),
        ("Licence: CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Licensed under GPLv3", "GPL-3.0"),
        (
            "   GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007",
            "LGPL-3.0",
        ),
    ],
)
def test_detects_short_forms_titles_and_notices_after_unrelated_negation(
    text, expected
):
    assert (
        licenses(text)
        == licenses(f"{generate_text(1)}.\n{text}\n{generate_text(2)}")
        == [expected]
    )


@pytest.mark.parametrize(
    ("expression", "names", "terms"),
    [
        ("MIT AND GPL-3.0-only", "MIT GPL-3.0-only", "share-alike"),
        ("MIT-0", "MIT-0", "public-domain"),
        ("(GPL-2.0+ WITH Linux-syscall-note OR MIT)", "GPL-2.0+ MIT", "permissive"),
        ("MIT OR ISC AND CC-BY-NC-4.0", "MIT ISC CC-BY-NC-4.0", "permissive"),
        ("(MIT OR ISC) AND\n * CC-BY-NC-4.0", "MIT ISC CC-BY-NC-4.0", "non-commercial"),
        ("MIT AND LicenseRef-Otterworks.", "MIT LicenseRef-Otterworks", "unknown"),
    ],
)
def test_parses_full_spdx_expression(expression, names, terms):
    text = f"/* SPDX-License-Identifier: {expression} */\nand more"
    actual = [
        (text[notice.start : notice.end], notice.license, notice.terms)
        for notice in SCANNER.notices(text)
    ]
    assert actual == [(name, name, terms) for name in names.split()]


def test_cue_and_compression_prefilters_match_exhaustive_alignment(monkeypatch):
    rng, texts = random.Random(1), []
    for i, template in enumerate(TEXT_TEMPLATES):
        words = template.wording.split()
        # Deliberately add noise to long notices.
        for _ in range(rng.randint(0, len(words) // 7)):
            words[rng.randrange(len(words))] += rng.choice([" also", "s"])
        texts.append(
            " ".join(
                [generate_text(i, rng.randrange(40)), *words, generate_text(i + 1, 20)]
            )
        )
    filtered = list(map(licenses, texts))
    monkeypatch.setattr(TemplateSet, "_blocks", lambda _, text: [(0, len(text))])
    monkeypatch.setattr("feedmend.llm.licenses.MIN_SAVING", -float("inf"))
    assert filtered == list(map(licenses, texts)) and sum(
        map(bool, filtered)
    ) > 0.9 * len(texts)


def test_distinguishes_older_creative_commons_versions():
    assert licenses(
        "Available under the Creative Commons Attribution-ShareAlike 3.0 terms."
    ) == ["CC-BY-SA-3.0"]
    assert licenses("Photo under CC BY-NC-ND 2.0; map under CC BY 2.5") == [
        "CC-BY-NC-ND-2.0",
        "CC-BY-2.5",
    ]


@pytest.mark.parametrize("marks", [("1.", "2.", "3."), "***"])
def test_distinguishes_bsd_variants_by_clauses(marks):
    first_two_clauses = f"""Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        {marks[0]} Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.
        {marks[1]} Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution."""
    third_clause = f"""{marks[2]} Neither the name of Otterworks Ltd. nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission."""
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS".'
    assert licenses(f"{first_two_clauses}\n{disclaimer}") == ["BSD-2-Clause"]
    assert licenses(f"{first_two_clauses}\n{third_clause}\n{disclaimer}") == [
        "BSD-3-Clause"
    ]


def test_reports_span_and_minor_differences():
    text = "😀 Offered UNDER THE GNU GENERAL PUBLIC LICENCE, in version 3. Enjoy!"
    (notice,) = SCANNER.notices(text)
    assert (notice.license, notice.differences) == ("GPL-3.0", ["+in"])
    assert (
        text[notice.start : notice.end]
        == "UNDER THE GNU GENERAL PUBLIC LICENCE, in version 3"
    )


def test_detects_repeated_notices_once_per_occurrence():
    assert (
        licenses("Under the MIT License. All rights reserved.\n" * 100)
        == ["MIT", "All-Rights-Reserved"] * 100
    )


def test_handles_edge_case_rows_and_reports_most_restrictive_terms(spark):
    multi_license_text = (
        f"Under CC BY-NC 4.0. {generate_text(3, 30_000)} Code under the MIT License"
    )
    actual = scan_licenses(
        table(
            spark,
            [
                *edge_case_rows(),
                (None, multi_license_text),
                (20, multi_license_text),
                (20, multi_license_text),
            ],
        )
    ).collect()
    licensed_rows = [
        (doc_id, "non-commercial", "CC-BY-NC-4.0", "MIT") for doc_id in (None, 20, 20)
    ]
    expected = [(doc_id, None) for doc_id, _ in edge_case_rows()] + licensed_rows
    assert to_multiset(
        (row.doc_id, row.terms, *row.licenses) for row in actual
    ) == to_multiset(expected)


def test_rejects_template_without_a_cue(spark):
    with pytest.raises(ValueError):
        scan_licenses(
            table(spark, []), [LicenseTemplate("Own", "permissive", "do as you like")]
        )


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).collect() == []
