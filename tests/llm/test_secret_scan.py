"""Tests that candidate offsets are exact and the random forest separates secrets from false positives on held-out data.

All credentials in this file are fake, random test data.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from ferrywatch.llm.forest import fit_random_forest
from ferrywatch.llm.secret_scan import (
    build_corpus_dictionary,
    find_candidates,
    fit_secret_filter,
    scan_secrets,
    with_features,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    collect_single_row,
    collect_sorted_rows,
    collect_sorted_values,
)

PLAIN_WORDS = "your token goes here change this value before running example default service account".split()


def generate_labeled_lines(
    rng: random.Random, count: int
) -> list[tuple[str, str, int]]:
    """Generate (line, path, is_secret) rows with one candidate each. Each negative has one distinguishing feature."""

    def generate_line(index: int) -> tuple[str, str, int]:
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
        )
        filler = generate_text(rng, 4)
        return [
            (f'{filler} api_key = "{token}" {filler}', "app/main.py", 1),
            (
                f"{filler} password: {''.join(rng.choices(string.ascii_lowercase, k=22))}",
                "app/main.py",
                1,
            ),
            (f'{filler} checksum = "{token}" {filler}', "app/main.py", 0),
            (f'{filler} api_key = "{token}" {filler}', "tests/fixtures.py", 0),
            (
                f"{filler} password: {''.join(rng.sample(PLAIN_WORDS, 4))}",
                "app/main.py",
                0,
            ),
        ][index % 5]

    return [generate_line(index) for index in range(count)]


def as_documents(spark, rows):
    df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, source string, label int",
    )
    return df.coalesce(2)


@pytest.fixture(scope="module")
def dictionary(spark):
    return build_corpus_dictionary(
        make_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, " ".join(PLAIN_WORDS)]))
    )


@pytest.fixture(scope="module")
def model(spark, dictionary):
    docs_df = as_documents(
        spark,
        [
            *generate_labeled_lines(random.Random(0), 500),
            ("secret=abcdefgh", None, None),
        ],
    )
    findings_df = find_candidates(docs_df).join(
        docs_df.select("doc_id", "label"), "doc_id"
    )
    return fit_secret_filter(with_conflicting_columns(findings_df), dictionary)


def test_separates_secrets_from_false_positives_on_held_out_data(spark, model):
    rows = generate_labeled_lines(random.Random(1), 300)

    predictions = collect_sorted_rows(
        scan_secrets(as_documents(spark, rows), model), "doc_id", "is_secret"
    )

    assert (
        sum(
            prediction == label
            for (_, prediction), (_, _, label) in zip(predictions, rows, strict=True)
        )
        >= 294
    )


def test_offsets_count_code_points_in_edge_case_rows(spark, model):
    token = "q7Zp1Xk9Lm3Vb8Ns5Td2"
    text = f"é𝄞 {token} short https://host.example key={token}== A_VERY_LONG_SECRET_NAME='x9Y8z7W6'"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (None, token),
        (21, f"{'word ' * 200_000}{token * 20_000}"),
    ]

    findings = collect_sorted_rows(scan_secrets(make_documents_df(spark, rows), model))

    values = [dict(rows)[doc_id][start:end] for doc_id, start, end, *_ in findings]
    assert values == [
        token,
        f"{token}==",
        "A_VERY_LONG_SECRET_NAME",
        "x9Y8z7W6",
        token * 20_000,
        token,
    ]
    assert [row[3] for row in findings] == [
        hashlib.sha256(value.encode()).hexdigest() for value in values
    ]


def test_short_and_special_character_values_are_candidates_after_keyword_or_assignment(
    spark,
):
    # These credentials are fake test data.
    expected = {
        "Authorization: Bearer q7Zp1Xk9Lm": ["q7Zp1Xk9Lm"],
        "é my secret key is q7Zp1Xk9Lm3V.": ["q7Zp1Xk9Lm3V"],
        'password = "P@ssw0rd!2024" pwd=h!2': ["P@ssw0rd!2024", "h!2"],
        f"pin ={' ' * 99}'a b\\'#1' code:\tx9Y8z7W6": ["a b\\'#1", "x9Y8z7W6"],
        'note: "use q7Zp1Xk9Lm3Vb8Ns5Td2 now"': [
            "use q7Zp1Xk9Lm3Vb8Ns5Td2 now",
            "q7Zp1Xk9Lm3Vb8Ns5Td2",
        ],
        f'blob = "{"a! " * 50_000}"': ["a! " * 50_000],
        'a keyboard and "plain quoted words"': [],
    }

    candidates = collect_sorted_rows(
        find_candidates(make_documents_df(spark, enumerate(expected))),
        "doc_id",
        "start",
        "value",
    )

    assert candidates == [
        (doc_id, text.index(value), value)
        for doc_id, (text, values) in enumerate(expected.items())
        for value in values
    ]


def test_features_are_computed_without_python_udfs(spark, dictionary):
    features_df = with_features(
        find_candidates(
            as_documents(spark, [("my Token: changeXX9_12zzzz", "a/.env", 0)])
        ),
        dictionary,
    )

    features = collect_single_row(features_df)

    assert (
        features["length"],
        features["coverage"],
        features["digit_transitions"],
    ) == (16, round(3 / 13, 2), 0.13)
    assert (
        features["settings_path"]
        == features["assigned"]
        == features["secret_word_before"]
        == 1
    )
    assert features["example_path"] == 0
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(features_df))


def test_random_forest_learns_xor(spark):
    points_df = spark.range(2_000, numPartitions=2).select(
        F.col("id").alias("example"),
        *(
            F.pmod(F.xxhash64("id", F.lit(name)), F.lit(20)).alias(name)
            for name in "xyz"
        ),
    )
    points_df = points_df.withColumn(
        "label", ((F.col("x") < 7) != (F.col("y") < 12)).cast("int")
    )

    forest = fit_random_forest(
        points_df.where("example < 1500"), list("xyz"), trees=5, depth=4, seed=0
    )

    assert (
        points_df.where("example >= 1500")
        .where(F.round(forest.probability()) != F.col("label"))
        .count()
        == 0
    )


def test_untrained_model_flags_every_candidate_and_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_secret_filter(
        find_candidates(empty_df).withColumn("label", F.lit(1)),
        build_corpus_dictionary(empty_df),
    )

    assert collect_sorted_values(
        scan_secrets(make_documents_df(spark, {1: "x" * 16}), untrained_model),
        "is_secret",
    ) == [True]
    assert collect_sorted_rows(scan_secrets(empty_df, untrained_model)) == []
