"""Tests for license detection, using synthetic license notices."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.license_signatures import default_signatures, parse_signatures
from tallyhouse.llm.licenses import with_licenses
from tests.llm.corpus import (
    split_alphanumeric,
    collect_and_check_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

LICENSES_BY_NOTICE = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "cc by cc by": ["cc-by"],
    "Licensed under the Apache License,\n * Version 2.0 (the 'License')": [
        "apache-2.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU General Public License as published by\n# the Free Software Foundation; either "
    "version 3 of the License, or (at your option) any later version": [
        "gpl-3.0-or-later"
    ],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "Dual licence: GPLv2 or the MIT License": ["gpl-2.0", "mit"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Neither the name of Example Ltd nor its staff may be used to endorse or promote products "
    "derived from this software": ["bsd-3-clause"],
    "© Exemple. Tous droits réservés.": ["all-rights-reserved"],
    "A permit license for the Apache helicopter, sent by cc": [],
}


def test_assigns_most_specific_license_labels(spark):
    long_text = generate_text(random.Random(1), 200_000) + " MIT License"
    expected = LICENSES_BY_NOTICE | {long_text: ["mit"]}
    rows = collect_and_check_columns(
        with_licenses(
            create_documents_df(spark, make_edge_case_rows(expected)).withColumn(
                "score", F.lit("x")
            )
        )
    )
    assert len(rows) == len(make_edge_case_rows(expected))
    for row in rows:
        assert row.licenses == expected.get(row.text, [])
        assert row.n_words == len(split_alphanumeric(row.text))
        assert (row.score > 0) == bool(row.licenses) and row.score <= 1


def test_keyword_prefilter_preserves_all_signature_matches(spark):
    signatures = default_signatures()
    rng = random.Random(2)
    assert len(signatures) >= 200
    texts = [
        " ".join(rng.choices([*LICENSES_BY_NOTICE, "é", "x"], k=5)) for _ in range(40)
    ]
    texts += [re.sub(r"\[c(s)]|\([^()]*\)\?", r"\1", s.pattern) for s in signatures]
    for row in with_licenses(create_documents_df(spark, enumerate(texts))).collect():
        normalised_text = f" {' '.join(split_alphanumeric(row.text))} "
        unfiltered_matches = [
            (signature.label, normalised_text.count(" ", 0, match.start()))
            for signature in signatures
            for match in re.finditer(f" (?:{signature.pattern})(?= )", normalised_text)
        ]
        assert sorted(
            (detection.label, detection.start_word) for detection in row.detections
        ) == sorted(unfiltered_matches)


def test_every_pattern_requires_its_keyword():
    for signature in default_signatures():
        required = signature.pattern
        while "(" in required:
            required = re.sub(r"\([^()]*\)", "~", required)
        assert "|" not in required and re.search(
            f"{signature.keyword}(?![?*])", required
        )


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    signature_spec = "[claim]\nlong <a> b c\nweak <x> y\nfirst <p> q\nsecond <q> r\n"
    signature_spec += "[tag]\ninner <b>\nstrong <y> z"
    docs_df = create_documents_df(spark, [(1, "É: A-b c; x y z; p q r")])
    row = with_licenses(docs_df, signatures=parse_signatures(signature_spec)).first()
    unsuppressed = [
        detection for detection in row.detections if not detection.suppressed
    ]
    assert [
        row.text[detection.start_char : detection.end_char]
        for detection in unsuppressed
    ] == ["A-b c", "y z", "p q"]
    assert row.licenses == ["first", "long", "strong"] and len(row.detections) == 6


def test_base_columns_include_suppressed_matches(spark, tmp_path):
    rows = [(1, "See CC BY-NC, cc by and the MIT license"), (2, None)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        row[:7] for row in queries.license_labels(spark, str(tmp_path)).collect()
    ) == [
        (1, 10, 3, 1, 8, "cc-by,mit", "cc-by,cc-by-nc,mit"),
        (2, 0, 0, None, None, "", ""),
    ]


def test_rejects_signature_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        parse_signatures("[name]\nmit mit license")


def test_empty_input_returns_no_rows(spark):
    assert with_licenses(create_documents_df(spark, [])).collect() == []
