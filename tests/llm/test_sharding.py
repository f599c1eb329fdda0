"""Check minimax shard capacity against a dynamic programming reference over all boundaries."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from marginlens.errors import SettingsError
from marginlens.llm import sharding
from tests.llm.corpora import make_documents, make_edge_case_documents


def compute_optimal_capacity(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(max(best[j], end - prefix_sums[j]) for j in range(i + 1))
            for i, end in enumerate(prefix_sums)
        ]
    return best[-1]


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        (random.Random(16).choices(range(1, 300), k=250), 16),
        (random.Random(17).choices([1, 2, 3, 500], [30, 30, 30, 1], k=200), 5),
        ([1] * 100, 7),
        ([4, 9000, 4, 4], 3),
        ([5, 6], 4),
        ([7, 1], 1),
    ],
)
def test_boundaries_minimize_capacity_at_coarse_resolution(
    spark, monkeypatch, sizes, shards
):
    monkeypatch.setattr(sharding, "OUTLINE_CELLS", 8)
    end_offsets = list(accumulate(sizes))
    boundaries = sharding.find_minimax_boundaries(
        spark.createDataFrame(pa.table({"end": end_offsets})), shards
    )
    assert (
        len(boundaries) == shards - 1
        and boundaries == sorted(boundaries)
        and set(boundaries) <= {0, *end_offsets}
    )
    assert max(
        end - start for start, end in pairwise([0, *boundaries, end_offsets[-1]])
    ) == compute_optimal_capacity(sizes, shards)


def test_duplicate_texts_are_colocated_in_contiguous_shards(spark, as_if_large):
    rng = random.Random(18)
    texts = [
        rng.choice([None, "", "é" * rng.randrange(200), "copy"]) for _ in range(400)
    ]
    rows = sorted(
        sharding.assign_shards(make_documents(spark, texts), 6).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.doc_id for row in rows] == sorted(
        range(400), key=lambda doc_id: texts.index(texts[doc_id])
    )

    rows_by_text = defaultdict(list)
    rows_by_shard = defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        rows_by_text[row.text].append(row)
        rows_by_shard[row.shard].append(row)
    assert all(
        len({row.shard for row in group}) == 1 for group in rows_by_text.values()
    )
    assert list(rows_by_shard) == list(range(6))
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    capacity = compute_optimal_capacity(
        [sum(row.size for row in group) for group in rows_by_text.values()], 6
    )
    assert (
        max(sum(row.size for row in shard) for shard in rows_by_shard.values())
        == capacity
    )


def test_written_rows_have_unique_shard_and_slot(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    sharding.write_shards(sharding.assign_shards(docs_df, 3), str(tmp_path / "shards"))
    assert (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("shard", "slot")
        .distinct()
        .count()
        == docs_df.count()
    )
    with pytest.raises(SettingsError):
        sharding.assign_shards(docs_df, 0)
