import re

import pytest

from heatwire.llm.license_expressions import (
    ExpressionError,
    LicenseCategory,
    evaluate,
    to_postfix,
)
from heatwire.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_rows_equal


def compute_expected_license_stats(doc_id, text, *_):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = {
        start: label
        for tokens, label in phrases
        for start in range(len(words))
        if words[start : start + len(tokens)] == tokens
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_base_phrase_scan_matches_reference(spark, stored_rows):
    texts = [
        "MIT\n\n--license",
        "é CC_BY cc by cc",
        "submit license",
        "mit licenseé",
        "MİT license",
        "cc by",
    ]
    texts += [
        "gnu general",
        "public license",
        "gnu gnu general public license; apache license",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), *stored_rows]
    report = scan_licenses(create_documents_df(spark, rows)).collect()
    assert_rows_equal(
        [row[:6] for row in report],
        [compute_expected_license_stats(*row) for row in rows],
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)


def test_derives_labels_score_and_terms_from_spdx_tags_and_notices(spark):
    # Synthetic license notices.
    tag = "SPDX-License-Identifier"
    cases = {
        f"é /* {tag}: (MIT OR GPL-2.0+) AND Zlib */": (
            "gpl,mit,zlib",
            1.0,
            "(mit OR gpl-2.0+) AND zlib",
            "permissive",
        ),
        f"<!-- {tag}: MIT -->\n# {tag}: LicenseRef-x": (
            "mit,other",
            1.0,
            "mit AND licenseref-x",
            "unknown",
        ),
        f"{tag}: MIT OR\nISC": ("invalid-tag", 0.25, None, None),
        "Licensed under CC BY-NC 4.0.": (
            "cc-by,cc-by-nc",
            0.9,
            "cc-by-nc",
            "restricted",
        ),
        "All rights reserved. See the BSD license.": (
            "all-rights-reserved,bsd",
            0.5,
            "bsd",
            "permissive",
        ),
        "All rights reserved.": (
            "all-rights-reserved",
            0.5,
            "all-rights-reserved",
            "reserved",
        ),
        "What is an SPDX license identifier?": ("", 0.0, None, None),
    }
    report_df = scan_licenses(
        create_documents_df(spark, enumerate(cases), partitions=1)
    )
    expected = [(doc_id, *values) for doc_id, values in enumerate(cases.values())]
    assert_rows_equal(
        report_df.select("doc_id", "labels", "score", "expression", "terms"), expected
    )


def test_to_postfix_respects_precedence_and_left_associativity():
    assert (
        " ".join(to_postfix("a OR b AND c WITH d or (e OR f) and g"))
        == "a b c d with and or e f or g and or"
    )
    assert to_postfix("(" * 5_000 + "MIT" + ")" * 5_000) == ["mit"]


@pytest.mark.parametrize(
    "expression, terms",
    [
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", LicenseCategory.PERMISSIVE),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", LicenseCategory.RESTRICTED),
        (
            "GPL-2.0-or-later WITH Classpath-exception-2.0 AND CC0-1.0",
            LicenseCategory.WEAK_COPYLEFT,
        ),
        ("Apache-2.0 WITH LLVM-exception", LicenseCategory.PERMISSIVE),
        ("Mitre AND MIT", LicenseCategory.UNKNOWN),
    ],
)
def test_evaluate_returns_license_category(expression, terms):
    assert evaluate(expression).terms == terms
    assert evaluate(evaluate(expression).text) == evaluate(expression)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "()",
        "a b",
        "a AND",
        "OR a",
        "(a",
        "a)",
        "a / b",
        "(a OR b) WITH c",
        "a WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ExpressionError):
        evaluate(text)
