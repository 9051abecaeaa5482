from __future__ import annotations

from fractions import Fraction

import pytest

from kinwalk.llm import queries, queries_sql
from kinwalk.llm.licenses import Template, scan_licenses
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_alphanumeric, make_text


def brute_force(rows, templates):
    for doc_id, words in ((doc_id, split_alphanumeric(text)) for doc_id, text in rows):
        for template_id, template in enumerate(templates):
            template_words = split_alphanumeric(template.text)
            stride = next(
                2**power for power in range(20) if 2**power >= len(template_words)
            )
            for start in range(0, len(words), stride):
                block = words[start : start + 2 * stride]
                containment = Fraction(
                    len(set(template_words) & set(block)), len(set(template_words))
                )
                positions = [
                    pos
                    for pos in range(start, start + stride)
                    if words[pos : pos + len(template_words)] == template_words
                ]
                if (
                    positions
                    if template.verbatim
                    else containment >= Fraction(str(template.threshold))
                ):
                    yield doc_id, template_id, template.label, start, start + len(
                        block
                    ) - 1, float(containment), positions


def test_block_filters_have_no_false_negatives(spark):
    templates = [
        Template(f"t{n}", make_text(-n, n, 40), (0.5, 0.7, 0.8, 1)[n % 4])
        for n in range(1, 24)
    ]
    templates += [
        Template("pair", "w1, W2", verbatim=True),
        Template("odd", "that is there", verbatim=True),
    ]
    rows = [
        (n, f"{make_text(n, n, 45)} {templates[n % 25].text}\n{make_text(n, n % 7, 9)}")
        for n in range(80)
    ]
    rows += [(99, make_text("long", 20_000, 60)), *EDGE_CASE_ROWS]
    result_df = scan_licenses(documents(spark, rows, "matches n_words word"), templates)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "inline(matches)"), brute_force(rows, templates)
    )
    assert_rows_equal(
        result_df.drop("matches"),
        [(doc_id, len(split_alphanumeric(text))) for doc_id, text in rows],
    )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
    assert_rows_equal(scan_licenses(documents(spark, [(1, None)])), [(1, 0, [])])
    for templates in (
        [],
        [Template("none", "...")],
        [Template("any", "word", threshold=0)],
    ):
        with pytest.raises(ValueError):
            scan_licenses(documents(spark, []), templates)


def test_query_labels_phrases_and_reworded_notices(spark, tmp_path):
    # The notices are synthetic test data.
    reworded = "Redistribution and use in source or binary form, with or without modification, are permitted provided"
    rows = [
        (1, "Free under the\nMIT license. Or CC BY-NC, or cc by nc."),
        (2, f"{make_text(1, 77)} {reworded} that the following conditions are met"),
        (3, "the license under mit"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 13, 3, 1, 10, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 98, 0, None, None, "", "bsd", 18 / 19),
        (3, 4, 0, None, None, "", "", 0.0),
    ]
    assert_rows_equal(queries.license_notices(spark, str(tmp_path)), expected)


def test_license_names_require_exact_word_order(spark):
    # The sentences are synthetic test data.
    expected = {
        "We reserved all seats; human rights matter": [],
        "Under the GNU Lesser General Public License, version 3": ["lgpl"],
        "Under the GNU Affero General Public License, version 3": ["agpl"],
        "GNU General Public License, version 3, see section 2": ["gpl-3"],
        "// SPDX-License-Identifier: MIT OR GPL-2.0-only": ["gpl-2", "mit"],
        "Shared as CC BY 4.0. All rights reserved.": ["all-rights-reserved", "cc-by"],
    }
    result_df = scan_licenses(documents(spark, list(enumerate(expected))))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "array_sort(array_distinct(matches.label))"),
        enumerate(expected.values()),
    )


def test_query_phrases_match_reference_sql(spark, larger_data_dir):
    result_df = queries.license_notices(spark, larger_data_dir).drop("labels", "score")
    assert_matches_sql(result_df, queries_sql.LICENSE_PHRASES, larger_data_dir)
