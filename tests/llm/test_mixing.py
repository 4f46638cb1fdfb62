"""Tests for curriculum mixing: per-source targets, document sampling and training order."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starwharf.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    documents,
    generate_text,
    spaced_words,
)
from tests.support import create_dataframe, collect_in_order

SCHEDULES_SCHEMA = "source string, weights array<double>"


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        remaining_weight = sum(
            weights[source] for source in sources if source not in capped_targets
        )
        targets = {
            s: remaining_budget * weights[s] / remaining_weight
            for s in sources
            if s not in capped_targets
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def test_sampled_size_per_source_approximates_capped_target(spark, realistic, tmp_path):
    hot_key_records = [
        (20_000 + n, generate_text(n, 300), "en", "hot") for n in range(500)
    ]
    tiny_records = [(30_000, "", "en", "Zero"), (30_001, "a", "en", "é")]
    records = [*realistic, *hot_key_records, *tiny_records, *EDGE_CASE_DOCUMENTS]
    sizes = Counter()
    max_doc_sizes = Counter()
    source_by_doc_id = {record[0]: record[3] for record in records}
    for _, text, _, source in set(records):
        sizes[source] += len(spaced_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(spaced_words(text)))
    targets = compute_redistributed_targets(sizes)

    result = queries.curriculum_mix(
        spark, write_corpus_dataset(tmp_path, records)
    ).collect()
    expected = Counter(
        (doc_id, len(spaced_words(text))) for doc_id, text, *_ in set(records)
    )
    assert Counter((row.doc_id, row["size"]) for row in result) == expected
    sampled_sizes = Counter()
    for row in result:
        source = (
            "web"
            if row.doc_id is None and row["size"]
            else source_by_doc_id[row.doc_id]
        )
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row["size"], 2 * row["size"])
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[s] - target) <= max_doc_sizes[s] / 2
        for s, target in targets.items()
    )


def test_short_documents_compensate_for_size_skew():
    sizes = {f"lumpy {n}": [1000, *range(20, 60)] for n in range(20)} | {
        "even": [1, 30] * 1000
    }
    records = [
        ("a " * size, None, source) for source in sizes for size in sizes[source]
    ]
    docs = documents((doc_id, *record) for doc_id, record in enumerate(records))
    schedules_df = create_dataframe(
        SCHEDULES_SCHEMA, [(source, [sum(sizes[source])]) for source in sizes]
    )
    plan = mixing.plan_curriculum(docs, schedules_df, budget=0.7)
    sampled_rows = collect_in_order(
        plan.steps.join(plan.documents, "key"), "key.source", "size"
    )
    for source in sizes:
        sampled_size = sum(size for name, size in sampled_rows if name == source)
        assert sampled_size == pytest.approx(0.7 * sum(sizes[source]), abs=30)
    assert sampled_rows.count(("even", 30)) == pytest.approx(700, abs=25)


@pytest.mark.parametrize(
    "weights, share, time",
    [
        ([2.0, 2.0], 0.3, 0.3),
        ([0.0, 2.0], 0.25, 0.5),
        ([2.0, 0.0], 0.75, 0.5),
        ([0.0, 0.0, 4.0], 0.25, 0.75),
        ([1.0, 0.0, 0.0, 1.0], 0.5, 1 / 3),
        ([1.0, 0.0, 0.0, 1.0], 0.625, 5 / 6),
    ],
)
def test_schedule_inverse_cdf_maps_share_to_time(spark, weights, share, time):
    actual = (
        spark.range(1)
        .select(mixing.schedule_inverse_cdf(lit(weights), lit(share)))
        .first()[0]
    )
    assert actual == pytest.approx(time)


def test_order_follows_schedules_regardless_of_partitioning(settings):
    sources = ["early", "late", None, "unlisted"]
    records = [(n, generate_text(n, 10), "en", sources[n % 4]) for n in range(800)]
    docs = documents([*records, records[0]])
    schedules_df = create_dataframe(
        SCHEDULES_SCHEMA, [("early", [2, 0]), ("late", [-1, 2]), (None, [1])]
    )

    def mix_corpus(corpus_df):
        plan = mixing.plan_curriculum(corpus_df, schedules_df, budget=0.75)
        return mixing.apply_curriculum(corpus_df, plan)

    mixed_df = mix_corpus(docs)
    ordered_rows = collect_in_order(mixed_df, "doc_id", "source")
    assert mixed_df.columns == docs.columns
    assert Counter(source for _, source in ordered_rows) == {
        "early": 200,
        "late": 200,
        None: 200,
    }
    assert Counter(source for _, source in ordered_rows[:300]) == {
        "early": 150,
        "late": 50,
        None: 100,
    }

    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        collect_in_order(mix_corpus(docs.repartition(3)), "doc_id", "source")
        == ordered_rows
    )


def test_texts_are_shuffled_once_for_the_join_and_once_for_the_sort(
    no_broadcast, capsys
):
    docs = documents([(1, "a b", "en", "web")])
    plan = mixing.plan_curriculum(docs, mixing.assign_schedules_round_robin(docs))
    mixing.apply_curriculum(docs, plan).explain()
    # The third Exchange shuffles plan.steps.
    assert capsys.readouterr().out.count("Exchange") == 3
