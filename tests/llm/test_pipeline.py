"""End-to-end tests for the five-stage corpus pipeline."""

import pytest

import corpus_pipeline
from tabwright.llm.simhash import simhash_components
from tabwright.llm.tables import TABLES
from tabwright.llm.words import folded_words
from tabwright.sources.stored import StoredTable
from tests.llm.support import make_documents_df, lower_ascii, generate_text, stored
from tests.support import values


def test_each_stage_transforms_previous_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def record_and_run(spark, docs_df, sf_dir):
            stage_inputs.append(docs_df.toPandas().set_index("doc_id").sort_index())
            return stage(spark, docs_df, sf_dir)

        return record_and_run

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main([data_dir, str(tmp_path)])
    mix = StoredTable(spark, str(tmp_path)).read().toPandas()
    raw, non_toxic, line_deduped, near_deduped, clean = stage_inputs

    labels = stored(data_dir, "labels")
    retention = labels.doc_id.isin(non_toxic.index).groupby(labels.toxic).mean()
    assert (
        retention[0] > 0.98
        and retention[1] < 0.3
        and non_toxic.equals(raw.loc[non_toxic.index])
    )

    keys = line_deduped.text.map(
        lambda text: list({*map(str.strip, lower_ascii(text).split("\n"))})
    )
    assert keys.explode().loc[lambda key: key.str.len() >= 10].is_unique
    assert (
        line_deduped.index.equals(non_toxic.index)
        and line_deduped.n_chars.sum() < non_toxic.n_chars.sum()
    )
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()

    assert near_deduped.text.is_unique and 0.85 * len(line_deduped) < len(
        near_deduped
    ) < len(line_deduped)

    items = [
        b" ".join(folded_words(text)) for text in stored(data_dir, "benchmark").text
    ]
    normalized = near_deduped.text.map(folded_words).map(b" ".join)
    contaminated = normalized.index[
        normalized.map(lambda text: any(item in text for item in items))
    ]
    assert (
        len(contaminated)
        and not contaminated.isin(clean.index).any()
        and len(clean) > 0.95 * len(near_deduped)
    )

    assert mix.doc_id.isin(clean.index).all() and mix.doc_id.value_counts().max() == 2
    assert abs(mix.taken.sum() - 1.5 * clean.text.str.split().str.len().sum()) <= 10


def count_text_shuffles(plan):
    """Count the shuffles in a physical plan whose schema includes a string column."""
    children = plan.children()
    child_shuffles = sum(
        count_text_shuffles(children.apply(i)) for i in range(children.size())
    )
    return child_shuffles + (
        plan.nodeName() == "Exchange" and "string" in plan.schema().simpleString()
    )


@pytest.mark.parametrize(
    "name, shuffles", [("line_dedup", 1), ("near_dedup", 1), ("mixing", 2)]
)
def test_stage_avoids_unnecessary_text_shuffles(
    spark, data_dir, configure, name, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, [generate_text(0)]), data_dir
    )
    assert (
        count_text_shuffles(
            result_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        == shuffles
    )


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "shard") == []


def test_recomputation_after_shuffle_file_loss_is_deterministic(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = make_documents_df(spark, [generate_text(i % 40) for i in range(100)])
    spark_env = spark.sparkContext._jsc.sc().env()
    for result_df in (
        simhash_components(docs_df),
        corpus_pipeline.mix_sources(spark, docs_df, data_dir),
    ):
        expected = values(result_df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert values(result_df) == expected
