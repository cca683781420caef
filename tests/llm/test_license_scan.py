"""Tests for the suffix automaton against brute-force substring search, and for license spans in edited texts."""

import re

from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm.license_scan import LicenseScanner, scan_licenses
from cohortline.llm.license_templates import TEMPLATES
from cohortline.llm.queries import license_findings
from cohortline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import assert_rows, body, documents

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)
SCANNER = LicenseScanner()


def scan_spans(text):
    return SCANNER.scan([text.encode()])[2][0]


@given(
    st.lists(TOKENS, min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=25),
    st.integers(1, 4),
)
def test_suffix_automaton_matches_brute_force(templates, text, min_match):
    longest_lengths = [0] * len(text)
    maximal_matches = set()
    for template_id, template in enumerate(templates):
        suffix_lengths = {}
        for end, token in enumerate(text, 1):
            for template_end in (
                pos
                for pos, template_token in enumerate(template, 1)
                if template_token == token
            ):
                suffix_lengths[end, template_end] = (
                    suffix_lengths.get((end - 1, template_end - 1), 0) + 1
                )
        for (end, template_end), length in suffix_lengths.items():
            longest_lengths[end - 1] = max(longest_lengths[end - 1], length)
            if (end + 1, template_end + 1) not in suffix_lengths and length >= min(
                min_match, len(template)
            ):
                maximal_matches.add((template_id, end, template_end, length))
    automaton = SuffixAutomaton(templates, min_match)
    assert [
        length for _, length in automaton.matching_statistics(text)
    ] == longest_lengths
    assert sorted(automaton.long_matches(text)) == sorted(maximal_matches)


def test_distinguishes_each_template_from_similar_licenses():
    for label, license_text in TEMPLATES:
        (span,) = scan_spans(
            "int main() {} /* " + license_text.upper().replace("\n", "\n * ") + " */"
        )
        assert (span.label, span.start, span.coverage) == (label, 2, 1.0)


def test_matches_are_chained_across_edits_but_not_across_long_gaps():
    license_text = dict(TEMPLATES)["bsd-3-clause"]
    # Fictional company name.
    (span,) = scan_spans(
        re.sub("(?i)the copyright holders?", "Example Widget Works Ltd", license_text)
    )
    assert (
        span.label == "bsd-3-clause"
        and 0.9 < span.coverage < 1
        and span.template_start == 0
    )
    words = dict(TEMPLATES)["isc"].split()
    assert scan_spans(" ".join(words[:55] + ["filler"] * 50 + words[55:])) == []
    assert scan_spans(" ".join(words[55:] + words[:55])) == []


def test_counts_mentions_within_document_boundaries(spark, tmp_path):
    rows = [
        (
            1,
            "The MIT-license, mit LICENSE; General Public\nLicense. All rights reserved.",
        ),
        (2, "apache"),
    ]
    rows += [(3, "license émit license"), (4, None)]
    documents(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(1, 11, 3, 1, 5, "gpl,mit", "all-rights-reserved,gpl,mit", 3 / 25)]
    expected += [
        (doc_id, n_words, 0, None, None, "", "", 0.0)
        for doc_id, n_words in ((2, 1), (3, 3), (4, 0))
    ]
    assert_rows(license_findings(spark, str(tmp_path)), expected)
    assert SCANNER.scan([b"apache", b"", b"license"])[1] == [[], [], []]


def test_finds_trailing_mention_in_edge_case_rows(docs, rows):
    licensed_df = docs.selectExpr("* EXCEPT (text)", "text || ' mit license' AS text")
    word_counts = [
        len(re.findall(rb"[0-9A-Za-z\x80-\xff]+", body(text))) for _, text in rows
    ]
    expected = [
        (row[0], 0, None) if row[1] is None else (row[0], n + 2, n)
        for row, n in zip(rows, word_counts)
    ]
    assert_rows(
        scan_licenses(licensed_df).selectExpr(
            "doc_id", "n_words", "array_max(mentions.start)"
        ),
        expected,
    )
    assert scan_licenses(docs.filter("doc_id = -1")).collect() == []
