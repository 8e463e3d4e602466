"""Test mixing targets against iterative reallocation, and the splitting tree's distribution."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabwright.llm import queries
from tabwright.llm.mixing import Mix, MixRecipe
from tabwright.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.llm.support import make_documents_df, generate_text, spaced_words, stored
from tests.support import get_final_plan, values


def reference_mixing_targets(sizes, weights, scale, max_epochs):
    capped = {}
    while True:
        budget = scale * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        unit_share = budget / (sum(uncapped_weights.values()) or 1)
        shares = {
            source: unit_share * weight for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(num_samples, *params):
        sample_col = sample_hypergeometric(
            *(F.lit(count).cast("long") for count in params), 0, "id"
        )
        return (
            spark.range(num_samples)
            .select(sample_col.alias("count"))
            .toPandas()["count"]
        )

    observed = draw_samples(20_000, 20, 14, 9).value_counts(normalize=True).to_dict()
    expected = {
        k: math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert observed == pytest.approx(expected, abs=0.01)
    large_counts = draw_samples(24, 10**10, 10**8, 5 * 10**9)
    assert abs(large_counts.mean() - 5e7) < 4000 and 2500 < large_counts.std() < 7500


def test_assigns_each_block_once_to_balanced_well_mixed_shards(spark):
    quotas = {0: 3000, 1: 1, 2: 0, 3: 1010}
    quotas_df = spark.createDataFrame(quotas.items(), "source_no int, quota long")
    assignments = assign_blocks_to_shards(quotas_df, shard_blocks=40, seed=1).toPandas()
    assert sorted(zip(assignments.source_no, assignments.block)) == [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    assert Counter(assignments.shard) == {**dict.fromkeys(range(100), 40), 100: 11}
    minority_source = assignments[
        (assignments.source_no == 3) & (assignments.shard < 100)
    ]
    assert minority_source.shard.value_counts().var() == pytest.approx(
        40 * 0.25 * 0.75, rel=0.4
    )
    assert abs(minority_source.shard.corr(minority_source.block)) < 0.1


def test_shard_contents_match_mix_plan(spark):
    rows = [
        (n, f" {generate_text(n, n % 30)}\n", "en", ["a", "a", "b", None][n % 4])
        for n in range(200)
    ]
    rows += [
        *rows[:9],
        (None, generate_text(0), "en", "b"),
        (300, None),
        (301, generate_text(1), "en", "unlisted"),
    ]
    weights = {"a": 1, "b": 9, None: 1, "web": 3}
    recipe = MixRecipe(
        weights, scale=1.2, max_epochs=3, block_words=50, shard_blocks=16, seed=4
    )
    mix = Mix.plan(make_documents_df(spark, rows), recipe)
    sizes = Counter()
    sampled_words = Counter()
    positions = {}
    for doc in mix.docs.collect():
        sizes[doc.source] += len(spaced_words(doc.text))
    shards = mix.shards().collect()
    texts = {row[0]: row[1] for row in rows}
    for row in shards:
        assert (
            texts[row.doc_id].startswith(row.text)
            and len(spaced_words(row.text)) == row.taken
        )
        sampled_words[row.source] += row.taken
        positions.setdefault(row.shard, []).append(row.position)
    targets = reference_mixing_targets(sizes, Counter(weights), 1.2, 3)
    assert sampled_words == Counter(
        {source: math.floor(t + 0.5) for source, t in targets.items()}
    )
    assert (
        sampled_words["b"] == 3 * sizes["b"]
        and sum(texts[r.doc_id] != r.text for r in shards) <= 2
    )
    assert len(positions) > 3 and all(
        sorted(p) == list(range(len(p))) for p in positions.values()
    )

    reordered_mix = Mix.plan(
        make_documents_df(spark, rows[::-1]).repartition(5), recipe
    )
    assert Counter(reordered_mix.shards().collect()) == Counter(shards)
    usage = values(reordered_mix.usage(), "taken")
    assert (len(usage), sum(usage)) == (len(rows), sampled_words.total())


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": [1, -1]}, {"max_epochs": 0}]
)
def test_rejects_invalid_recipe(options):
    with pytest.raises(ValueError):
        MixRecipe(**{"weights": [1], **options})


def test_report_meets_targets_without_python_udfs(spark, data_dir):
    docs = stored(data_dir, "documents").set_index("doc_id").sort_index()
    word_counts = docs.text.map(spaced_words).map(len)
    sizes = word_counts.groupby(docs.source).sum().to_dict()
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_mixing_targets(sizes, weights, 1.5, 2)
    report_df = queries.source_mix(spark, data_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(report_df))
    actual = report_df.toPandas().set_index("doc_id").sort_index()
    assert list(actual["size"]) == list(word_counts)
    assert list(actual.source_size) == list(docs.source.map(sizes))
    assert list(actual.target) == pytest.approx(list(docs.source.map(targets)))
    assert actual.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
    assert actual.taken.between(0, 2 * word_counts).all()
