"""Tests that each pipeline stage drops exactly the documents it targets."""

import random

import pytest

import corpus_pipeline
from ferrywatch.llm.pieces import decode_pieces
from ferrywatch.llm.staging import keep
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text
from tests.support import collect_sorted_rows, collect_sorted_values


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item, texts = generate_text(rng, 30), {
        doc_id: generate_text(rng, 120) for doc_id in range(150)
    }
    # "grubwix" is a synthetic toxic word.
    texts |= {
        doc_id: f"{generate_text(rng, 50)} grubwix {generate_text(rng, 50)}"
        for doc_id in range(200, 230)
    }
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in texts if doc_id != 229]
    texts |= {
        300: texts[1],
        301: replace_random_words(rng, texts[2], 1),
        302: f"{generate_text(rng, 99)} {benchmark_item}",
    }
    texts |= {
        400: None,
        401: "",
        402: " ",
        403: generate_text(rng, 50_000),
        None: "a row without an id",
    }

    make_documents_df(spark, [*texts.items(), (3, texts[3])]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [*labels, (400, None)], "doc_id long, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame(
        [(1, benchmark_item), (2, None)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, planted, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda session, df, input_dir: stage_inputs.append(keep(df)) or stage(
            session, df, input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )

    encoded_df = corpus_pipeline.run_pipeline(spark, planted)

    ids = [collect_sorted_values(df, "doc_id") for df in stage_inputs]
    dropped_ids = [set(before) - set(after) for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [set(range(200, 230)), {1, 400}, {301}, {302}]
    assert (ids[1].count(3), ids[2].count(3)) == (2, 1)
    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    assert collect_sorted_rows(decode_pieces(encoded_df)) == collect_sorted_rows(
        stage_inputs[-1], "doc_id", "text"
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, planted, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, make_documents_df(spark, []), planted
        ).collect()
        == []
    )
