"""License detection tests using public notices, some deliberately modified, in synthetic text."""

import random
import textwrap

from marquee.llm.jobs import license_report
from marquee.llm.license_templates import TEMPLATES, LicenseTemplate
from marquee.llm.licenses import find_licenses
from tests.llm.corpus import evaluate_column, random_words
from tests.support import read_input_rows

MIT = max((t.wording for t in TEMPLATES if t.license == "MIT"), key=len)


def collect_license_notices(spark, texts, *fields: str) -> list[list[tuple]]:
    results = evaluate_column(spark, texts, find_licenses("text"))
    return [
        [tuple(notice[field] for field in fields) for notice in notices]
        for notices in results
    ]


def test_each_template_matches_only_its_license_standalone_and_embedded(spark):
    filler = " ".join(random_words(random.Random(1), 300))
    texts = [
        f"{padding} {template.wording} {padding}"
        for padding in ("", filler)
        for template in TEMPLATES
    ]
    expected = [[(template.license, "exact")] for template in TEMPLATES]
    assert collect_license_notices(spark, texts, "license", "verdict") == expected * 2


def test_detects_short_notice_despite_low_compression_savings(spark, large_dir):
    docs_df = spark.read.parquet(f"{large_dir}/documents.parquet")
    low_savings_docs = docs_df.filter("doc_id IN (3249, 3994, 5284, 7140)").collect()
    texts = [f"{doc.text}\nReleased under the MIT License." for doc in low_savings_docs]
    assert (
        collect_license_notices(spark, texts, "license", "verdict")
        == [[("MIT", "exact")]] * 4
    )


def test_notice_has_compression_savings_at_any_block_offset(spark):
    rng = random.Random(2)

    def generate_filler_with_cue() -> str:
        return f"copyright {''.join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(600))} "

    notice = "under the Apache License, Version 2.0"
    texts = [
        "".join(generate_filler_with_cue() for _ in range(num_cues)) + notice
        for num_cues in (1, 3, 10, 40)
    ]
    results = collect_license_notices(spark, texts, "license", "verdict", "saved_bytes")
    assert [[match[:2] for match in matches] for matches in results] == [
        [("Apache-2.0", "exact")]
    ] * 4
    assert min(matches[0][2] for matches in results) > len(notice) / 2


def test_reports_word_level_differences(spark):
    comment = textwrap.indent(textwrap.fill(MIT.upper(), 50), " * ")
    texts = [
        comment,
        MIT.replace("any person", "anyone"),
        MIT.replace("and/or", "but not"),
    ]
    assert collect_license_notices(
        spark, texts, "license", "verdict", "missing", "added"
    ) == [
        [("MIT", "exact", [], [])],
        [("MIT", "reworded", ["any", "person"], ["anyone"])],
        [("MIT", "altered", ["and", "or"], ["but", "not"])],
    ]


def test_matches_common_spellings_but_not_other_versions_or_cues_alone(spark):
    expected_by_text = {
        "Distributed under the terms of the MIT licence": [("MIT",)],
        "Free under GPLv3.": [("GPL-3.0",)],
        "Licensed under the Apache License, Version 1.1": [],
        "Shared under CC BY-NC-SA 2.5": [],
        "They left the license under the mat.": [],
    }
    assert collect_license_notices(spark, list(expected_by_text), "license") == list(
        expected_by_text.values()
    )


def test_handles_null_empty_duplicate_and_very_long_texts(spark):
    filler = "🎬 " * 700_000
    notice = "under the MIT License"
    texts = [
        None,
        "",
        notice,
        notice,
        filler + notice,
        f"{notice}. All rights reserved. " * 150,
    ]
    null, empty, original, duplicate, long_text_spans, repeated_spans = (
        collect_license_notices(spark, texts, "start", "end")
    )
    assert null == empty == [] and original == duplicate == [(0, len(notice))]
    assert long_text_spans == [(len(filler), len(filler + notice))]
    assert len(repeated_spans) == 300 and repeated_spans == sorted(set(repeated_spans))
    assert collect_license_notices(spark, []) == []


def test_supports_custom_templates_and_cues(spark):
    custom_templates = [
        LicenseTemplate("LicenseRef-House", "Nur für den internen Gebrauch bestimmt")
    ]
    column = find_licenses("text", custom_templates, cues="(?i)gebrauch")["license"]
    assert evaluate_column(spark, ["NUR für den internen Gebrauch."], column) == [
        ["LicenseRef-House"]
    ]


def test_license_report_matches_substring_search_on_sample(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        doc["doc_id"]: [
            name for name, phrase in phrases.items() if phrase in doc["text"]
        ]
        for doc in read_input_rows(sample_dir, "documents")
    }
    assert any(expected.values())
    assert dict(license_report(spark, sample_dir).drop("notices").collect()) == expected
