"""Test the license scan against brute-force template matching, using synthetic notices."""

import random

import pytest

from forecourt.llm.license_texts import FULL_TEXTS, PHRASES, TEMPLATES, split_texts
from forecourt.llm.licenses import LicenseRules, scan_licenses
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def test_notices_match_hand_computed_results(spark):
    texts = [
        "See the MIT\nLICENSE, or cc-by; mit license.",
        "Licensed under CC BY-NC 4.0.",
        "A permit license is no MIT licenseé, nor is this mit",
        "license",
        "Redistribution and use in source and binary\n * forms, with or without changes, are "
        "permitted\n * provided that the following conditions are met:",
    ]
    assert to_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))).drop("matches")
    ) == [
        (0, 9, 3, 2, 7, "cc-by,mit", "cc-by,mit", 1.0),
        (1, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        (2, 11, 0, None, None, "", "", 0.0),
        (3, 1, 0, None, None, "", "", 0.0),
        (4, 21, 0, None, None, "", "bsd", 18 / 19),
    ]


def test_prose_with_license_keywords_is_not_labeled(spark):
    texts = [
        "MIT released a study on the driver license rules for people under eighteen.",
        "All seats in the hall are reserved for the talk on human rights tonight.",
        "The general public needs no license to watch a gnu, a lesser kudu or the eclipse.",
        "The House of Commons was creative in its attribution of blame for the license fee.",
        "Under version 2.0 of the treaty, a licensed Apache pilot keeps the license for life.",
        "The software was released into the wild, and this domain is now free and public.",
        "Permission to use the hall for any purpose is granted, provided that the notice is seen.",
    ]
    actual = to_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))), "labels", "score"
    )
    assert actual == [("", 0.0)] * len(texts)


def test_restrictive_license_is_not_labeled_as_more_permissive(spark):
    cc_notice = "Creative Commons Attribution{} 4.0 International License".format
    cases = [
        (cc_notice(""), "cc-by"),
        (cc_notice("-ShareAlike"), "cc-by-sa"),
        (cc_notice("-NoDerivatives"), "cc-by-nd"),
        (cc_notice("-NonCommercial-ShareAlike"), "cc-by-nc,cc-by-nc-sa"),
        (cc_notice("-NonCommercial-NoDerivatives"), "cc-by-nc,cc-by-nc-nd"),
        ("under the GNU Affero General Public License, version 3", "agpl"),
        ("// SPDX-License-Identifier: BSD-3-Clause", "bsd"),
        ("(c) 2020 Example. All Rights\nReserved.", "all-rights-reserved"),
    ]
    result = scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
    assert to_sorted_rows(result, "doc_id", "labels") == list(
        enumerate(labels for _, labels in cases)
    )


def test_detects_later_clauses_without_license_name_or_opening(spark):
    quotes = [
        (
            "mit",
            "The above copyright notice and this permission notice shall be included in all\n"
            "copies or substantial portions of the Software.",
        ),
        (
            "bsd",
            "Neither the name of Example Corp nor the names of its contributors may be used to "
            "endorse or promote products derived from this software without specific prior "
            "written permission.",
        ),
        (
            "isc",
            'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD '
            "TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
        ),
        (
            "zlib",
            "Altered source versions must be plainly marked as such, and must not be\n"
            " * misrepresented as being the original software.",
        ),
        (
            "unlicense",
            "We make this dedication for the benefit of the public at large and to the detriment "
            "of our heirs and successors.",
        ),
        (
            "",
            "The author of this software is not liable for the notice above the copier.",
        ),
    ]
    cases = [
        (label, quote, offset) for label, quote in quotes for offset in range(0, 70, 7)
    ]
    texts = [
        f"{generate_text(1, offset)} {quote} {generate_text(2, 80)}"
        for _, quote, offset in cases
    ]
    actual = to_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "labels", "score"
    )
    assert [(labels, score >= 0.9) for _, labels, score in actual] == [
        (label, bool(label)) for label, _, _ in cases
    ]


def test_full_license_gets_only_its_own_label_at_any_offset(spark):
    cases = [
        (label, "word " * offset + text)
        for label, text in FULL_TEXTS
        for offset in range(32)
    ]
    df = documents(spark, enumerate(text for _, text in cases))
    actual = to_sorted_rows(scan_licenses(df), "doc_id", "labels")
    assert actual == list(enumerate(label for label, _ in cases))


@pytest.mark.parametrize("max_words", [7, 32])
def test_splitting_license_preserves_all_words(max_words):
    for label, text in FULL_TEXTS:
        templates = split_texts([(label, text)], max_words)
        chunks = [brute_force.alphanumeric_words(chunk) for _, chunk in templates]
        assert max(map(len, chunks)) <= max_words
        assert [
            word for chunk in chunks for word in chunk
        ] == brute_force.alphanumeric_words(text)


@pytest.mark.parametrize("percent", [90, 55])
def test_block_filters_have_no_false_negatives(spark, percent):
    rng, texts = random.Random(3), []
    for seed, (_, template) in enumerate(TEMPLATES * 4):
        noisy = " ".join(
            word for word in template.split() if rng.random() > 0.1 * (seed % 3)
        )
        texts.append(
            f"{generate_text(seed, seed)} {noisy} {generate_text(seed, seed % 7)} {rng.choice(PHRASES)[1]}"
        )
    rows = [
        *make_edge_case_corpus(),
        *enumerate(texts, 100),
        (100, texts[0]),
        (None, texts[1]),
    ]
    df = with_conflicting_columns(documents(spark, rows), "row labels blocks score")
    actual = scan_licenses(df, LicenseRules(percent=percent)).collect()

    def expected(text: str | None) -> tuple:
        phrase_hits = brute_force.find_phrase_positions(text, PHRASES)
        matches = brute_force.template_matches(text, TEMPLATES, percent, 32)
        return (
            len(brute_force.alphanumeric_words(text)),
            len(phrase_hits),
            *((phrase_hits[0][0], phrase_hits[-1][0]) if phrase_hits else (None, None)),
            ",".join(sorted({hit[1] for hit in phrase_hits})),
            ",".join(sorted({hit[1] for hit in phrase_hits + matches})),
            1.0 if phrase_hits else max((match[2] for match in matches), default=0.0),
            matches,
        )

    actual = [(*row[:-1], [tuple(match) for match in row.matches]) for row in actual]
    assert sorted(actual, key=str) == sorted(
        ((n, *expected(text)) for n, text in rows), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_rejects_templates_longer_than_block_overlap():
    with pytest.raises(ValueError, match="block_step"):
        LicenseRules(block_step=8)
