import textwrap

import yaml

from terrace.llm.licenses import CATALOGUE_FILE, known_licenses, scan_licenses
from terrace.llm.queries import document_licenses
from tests.llm.corpus import documents, generate_prose, read_rows, with_clashing_columns
from tests.support import row_multiset

CATALOGUE_ENTRIES = yaml.safe_load(CATALOGUE_FILE.read_text())["licenses"]
MIT, BSD = (CATALOGUE_ENTRIES[name]["texts"][0] for name in ("MIT", "BSD-3-Clause"))

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def collect_license_findings(spark, texts: list[str | None]) -> list[tuple]:
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    scanned_df = scan_licenses(docs, known_licenses(spark)).orderBy("doc_id")
    return scanned_df.select(
        "licenses", "whole_text_license", "license_category"
    ).collect()


def published(name: str) -> str:
    path = (
        CATALOGUE_FILE.with_name("license_texts") / f"{name.removesuffix('-only')}.txt"
    )
    return path.read_text(encoding="utf-8")


def test_detects_long_licenses_from_full_text(spark):
    copyleft = [
        "CC-BY-SA-4.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    categories = {"Apache-2.0": "permissive", "CC0-1.0": "public-domain"}
    categories |= dict.fromkeys(copyleft, "copyleft")
    texts = [textwrap.indent(published(name), "# ") for name in categories]
    # The GPL-3.0 appendix quotes the "any later version" header, so that matches too.
    extra_matches = {"GPL-3.0-only": ["GPL-3.0-or-later"]}
    expected = [
        ([name, *extra_matches.get(name, [])], name, category)
        for name, category in categories.items()
    ]
    assert collect_license_findings(spark, texts) == expected


def test_full_text_match_requires_terms_but_not_appendix(spark):
    apache = published("Apache-2.0")
    # The copyright holder and the modified term are fictitious.
    texts = [
        apache.replace("[yyyy] [name of copyright owner]", "2020 Nobody"),
        apache.partition("APPENDIX")[0],
        apache.partition("END OF TERMS")[0],
        apache.replace("royalty-free", "royalty-bearing"),
    ]
    assert [
        full_match for _, full_match, _ in collect_license_findings(spark, texts)
    ] == [*["Apache-2.0"] * 3, None]


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    # The copyright holders are fictitious.
    rewrapped = textwrap.fill(
        MIT.upper(), 24, initial_indent=" * ", subsequent_indent=" * "
    )
    older_wording = BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    texts = [
        f"MIT Licence\r\n\r\nCopyright (c) Nobody & Co.\r\n\r\n{MIT}",
        f"/* © 2001-2020 Nobody\n{rewrapped}\n */",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        f"# Copyright 1999 Nobody.\n# All rights reserved.\n\n{older_wording}",
    ]
    names = ["MIT", "MIT", "MIT", "BSD-3-Clause"]
    assert collect_license_findings(spark, texts) == [
        ([name], name, "permissive") for name in names
    ]


def test_modified_or_unrelated_text_does_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        f"{MIT} The Software shall be used for good.",
        "Not released under the MIT License.",
        "Copyright 2020 Nobody",
        "...",
        "",
        None,
    ]
    assert collect_license_findings(spark, texts) == [([], None, None)] * len(texts)


def test_most_restrictive_license_determines_category(spark):
    header = CATALOGUE_ENTRIES["MPL-2.0"]["texts"][0]
    text = f"{header}\n{generate_prose(1, 20_000)}\n// SPDX-License-Identifier: MIT\n{generate_prose(2, 9)}"
    assert collect_license_findings(spark, [text]) == [
        (["MIT", "MPL-2.0"], None, "copyleft")
    ]


def test_every_catalogue_text_matches_its_license(spark):
    catalogue_df = known_licenses(spark)
    scanned_df = scan_licenses(
        catalogue_df.selectExpr("0 AS doc_id", "*"), catalogue_df
    )
    assert scanned_df.filter("NOT whole_text_license <=> license").isEmpty()


def test_detects_license_notices_in_corpus(spark, corpus_dir):
    def get_expected_licenses(text: str | None) -> str:
        return ",".join(
            name for line, name in NOTICES.items() if line in (text or "").split("\n")
        )

    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    actual_df = document_licenses(spark, corpus_dir).select("doc_id", "licenses")
    assert row_multiset(actual_df) == row_multiset(
        (doc_id, get_expected_licenses(text)) for doc_id, text in rows
    )
