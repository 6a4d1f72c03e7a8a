"""Tests for licence detection across text variants. Copyright holders and the custom licence are fictional."""

import hashlib
import textwrap

from sheetfold.llm.licence_texts import (
    HEADERS,
    LICENCES,
    RIGHTS_RESERVED,
    load_packaged_licences,
)
from sheetfold.llm.licences import read_licence_files, scan_licences
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import rows


def test_matches_equivalent_variants_but_not_modified_terms(spark):
    mit = LICENCES["MIT"]
    bsd = LICENCES["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 47), " * ").replace("\n", "\r\n")
    british = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)").replace("holder", "OWNER")
    cases = [
        (f"MIT License\n\nCopyright (c) 2021 Some One\n{mit.upper()}", "MIT", ["MIT"]),
        (f"/* © Another\r\n{commented}\r\n */", "MIT", ["MIT"]),
        (british, "MIT", ["MIT"]),
        (
            f"Copyright 1999, Some One\nAll rights reserved.\n{bulleted}",
            "BSD-3-Clause",
            ["BSD-3-Clause", RIGHTS_RESERVED],
        ),
        (
            bsd.replace("the copyright holder nor", "A Firm nor"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (mit.replace("free of charge", "for a charge"), None, []),
        (mit + "Not for commercial use.", None, []),
        (f"import this\n\n{HEADERS['Apache-2.0']}\n\nan address", None, ["Apache-2.0"]),
        ("word " * 50_000 + "\nlicenced under CC-BY-SA 4.0", None, ["CC-BY-SA-4.0"]),
        ("It is not released under the MIT License.\nMIT", None, []),
        ("All rights reserved", RIGHTS_RESERVED, [RIGHTS_RESERVED]),
        *[(text, None, []) for text in EDGE_CASE_TEXTS],
    ]
    docs = documents(spark, [(i, text) for i, (text, _, _) in enumerate(cases)] * 2)
    actual = scan_licences(docs).orderBy("doc_id").select("text_licence", "licences")
    assert rows(actual) == [case[1:] for case in cases]


def test_matches_long_licences_by_full_text(spark):
    full_texts = load_packaged_licences()
    assert {
        "Apache-2.0",
        "GPL-3.0-only",
        "MPL-2.0",
        "Unlicense",
        "CC-BY-SA-4.0",
    } <= set(full_texts)
    cases = [
        *full_texts.items(),
        ("Apache-2.0", full_texts["Apache-2.0"].partition("APPENDIX")[0].upper()),
    ]
    actual = scan_licences(
        documents(spark, [(i, text) for i, (_, text) in enumerate(cases)])
    )
    assert rows(actual.orderBy("doc_id").select("text_licence")) == [
        case[:1] for case in cases
    ]


def test_licence_count_above_broadcast_limit(spark, tiny_broadcasts):
    texts = [
        LICENCES["ISC"],
        "Some prose\nReleased under the MIT License",
        "Some prose",
        None,
    ]
    actual = scan_licences(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    assert rows(actual.select("text_licence", "licences")) == [
        ("ISC", ["ISC"]),
        (None, ["MIT"]),
        (None, []),
        (None, []),
    ]


def test_custom_licence_files(spark, tmp_path):
    custom_licence = "Copyright <year>\n\nUse this licence freely.\nEND OF TERMS AND CONDITIONS\nAppendix"
    (tmp_path / "House-1.0.txt").write_text(custom_licence)
    (tmp_path / "Blank.txt").write_text("---\n")
    known_licences = read_licence_files(spark, str(tmp_path))
    docs = documents(spark, [(None, "USE this\nlicense, freely!"), (1, None)])
    assert rows(scan_licences(docs, known_licences).orderBy("doc_id")) == [
        (
            None,
            hashlib.sha256(b"usethislicensefreely").hexdigest(),
            "House-1.0",
            ["House-1.0"],
        ),
        (1, hashlib.sha256(b"").hexdigest(), None, []),
    ]
    assert rows(scan_licences(documents(spark, []), known_licences)) == []
