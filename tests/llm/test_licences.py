"""Tests for licence scanning against a brute-force Dice comparison and on embedded notices."""

import random

import pytest

from reelmill.llm.licence_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    Template,
)
from reelmill.llm.licences import scan_licences, load_templates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows_of


def dice(left: str, right: str) -> float:
    a, b = (
        set(zip(text.split(), text.split()[1:], strict=False)) for text in (left, right)
    )
    return 2 * len(a & b) / max(len(a) + len(b), 1)


def found(spark, texts, **options):
    result_df = scan_licences(documents(spark, enumerate(texts)), **options)
    return result_df.orderBy("doc_id").select("licence", "dice", "matches").collect()


@pytest.mark.parametrize("min_dice", [0.5, 0.85, 1.0])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)
    base_words = generate_text(rng, 80).split()
    templates = [
        Template(f"L{size:02}", " ".join(base_words[:size]))
        for size in (2, 5, 9, 20, 23, 80)
    ]
    texts = [
        make_near_duplicate(rng, " ".join(base_words[:size]), n)
        for size in range(2, 81)
        for n in (0, 1, 2)
    ]

    def find_best_match(text):
        negated_score, licence = min(
            (-dice(text, template.text), template.licence) for template in templates
        )
        return (licence, -negated_score) if -negated_score >= min_dice else (None, None)

    results = found(spark, texts, templates=templates, min_dice=min_dice)
    assert [row[:2] for row in results] == [find_best_match(text) for text in texts]


def test_each_template_matches_its_own_licence(spark):
    results = found(spark, [template.text for template in STANDARD_TEMPLATES])
    assert [row[:2] for row in results] == [
        (template.licence, 1.0) for template in STANDARD_TEMPLATES
    ]


def test_detects_notices_regardless_of_position_or_spelling(spark):
    filler = generate_text(random.Random(1), 30_000)
    mit_grant = next(
        template.text
        for template in STANDARD_TEMPLATES
        if template.text.endswith("conditions:")
    )
    commented_grant = "\r\n".join(f"# {line}" for line in mit_grant.splitlines())
    cases = {
        f"{filler}\nRELEASED under the “MIT Licence”": ["MIT"],
        f"{filler}. Licensed under CC BY-NC 4.0. {filler}": ["CC-BY-NC-4.0"],
        f"# {filler}\r\n#\r\n{commented_grant}\r\n#\r\n# {filler}": ["MIT"],
        "All rights reserved.\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            ALL_RIGHTS_RESERVED,
        ],
        "We were licensed under the old rules, and all rights of the MIT campus.": [],
    }
    results = found(spark, cases)
    assert [[match.licence for match in row.matches] for row in results] == list(
        cases.values()
    )
    assert results[0].matches == [("MIT", 1.0, 30_000, 5)]


def test_detects_multi_paragraph_licence_in_longer_text(spark):
    rng = random.Random(2)
    # The licence texts are synthetic.
    clauses = [generate_text(rng, 60) for _ in range(4)]
    filler = generate_text(rng, 2000, "de")
    three_clause = "\n\n".join(clauses[:3])
    four_clause = "\n\n".join(clauses)
    with_copyright = four_clause.replace(
        "\n\n", "\n\ncopyright 1999 the example authors\n\n", 1
    )
    texts = [
        f"{filler}\n{licence_text}\n{filler}"
        for licence_text in (three_clause, four_clause, with_copyright)
    ]
    texts += ["\n".join([filler, *clauses[:2]]), "\n".join([*clauses[2:], filler])]
    texts.append(f"\n{filler}\n".join(clauses))

    results = found(
        spark,
        texts,
        templates=[Template("three", three_clause), Template("four", four_clause)],
    )
    assert [row.matches for row in results] == [
        [("three", 1.0, 2000, 180)],
        [("four", 1.0, 2000, 240)],
        [("four", dice(with_copyright, four_clause), 2000, 245)],
        *[[]] * 3,
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_inputs(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "All rights reserved")] * 2]
    docs_df = add_conflicting_columns(documents(spark, rows), "Dice", "matches")
    result_df = scan_licences(docs_df)
    assert result_df.columns == [
        *docs_df.drop("Dice", "matches").columns,
        "licence",
        "dice",
        "matches",
    ]
    expected = [(ALL_RIGHTS_RESERVED, 1.0)] * 2 + [(None, None)] * len(EDGE_CASE_TEXTS)
    assert rows_of(result_df.select("licence", "dice")) == expected
    assert scan_licences(docs_df, templates=[]).filter("dice > 0").isEmpty()
    assert scan_licences(documents(spark, [])).collect() == []


def test_ties_between_identical_templates_break_alphabetically(spark, tmp_path):
    for name in ("B", "A"):
        (tmp_path / f"{name}.txt").write_text("do what you like")
    assert (
        found(spark, ["Do what you like!"], templates=load_templates(str(tmp_path)))[0][
            0
        ]
        == "A"
    )
