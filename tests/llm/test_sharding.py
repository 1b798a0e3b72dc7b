import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, when

from spinledger.llm import queries
from spinledger.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import build_edge_case_corpus, table, with_conflicting_columns
from tests.support import collect_sorted_rows


def assert_shards_follow_curve_order(rows: list) -> None:
    rows, shard_counts = (
        sorted(rows, key=lambda row: (row.curve_index, row.doc_id)),
        Counter(),
    )
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    for row in rows:
        assert row.slot == shard_counts[row.shard]
        shard_counts[row.shard] += 1


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    curve_indices = hilbert_index(cells.T, bits)
    assert sorted(curve_indices) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(curve_indices)], axis=0)).sum(axis=1) == 1
    ).all()


def test_shard_bounds_allow_data_skipping_on_skewed_grid(spark, tmp_path):
    rows = [
        (doc_id, "", 2.0**x, f"site {y:02d}")
        for doc_id, (x, y) in enumerate(product(range(16), repeat=2))
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, x double, y string")
    )
    assignments_df = assign_shards(documents_df, ["x", "y"], 16)
    bounds = shard_bounds(documents_df, assignments_df, ["x", "y"]).collect()
    assert sum(row.min_x <= 32 <= row.max_x for row in bounds) == 4
    assert sum(row.min_y <= "site 09" <= row.max_y for row in bounds) == 4

    write_shards(documents_df, assignments_df, str(tmp_path / "shards"))
    expected = (
        assignments_df.filter("shard = 5").orderBy("slot").select("doc_id").collect()
    )
    files = sorted((tmp_path / "shards" / "shard=5").glob("*.parquet"))
    assert [
        (doc_id,)
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == expected


def test_balances_shard_weights_when_one_cell_holds_most_rows(spark):
    rng = random.Random(0)
    texts = {
        doc_id: "x" * rng.randint(0, 50) if doc_id % 9 else None
        for doc_id in range(600)
    }
    skewed_key = when(col("doc_id") > 400, col("doc_id") % 7)
    rows = assign_shards(
        table(spark, texts), [skewed_key, lit("same")], 7, weight=length("text")
    ).collect()
    assert_shards_follow_curve_order(rows)
    shard_weights = [
        sum(len(texts[row.doc_id] or "") for row in rows if row.shard == shard)
        for shard in range(7)
    ]
    assert len(rows) == 600 and all(
        abs(weight - np.mean(shard_weights)) < 50 for weight in shard_weights
    )


def test_each_document_gets_own_shard_when_shards_outnumber_documents(spark):
    texts = build_edge_case_corpus()
    rows = assign_shards(table(spark, texts), [length("text")], 40).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and {
        row.slot for row in rows
    } == {0}
    assert all(0 <= row.shard < 40 for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, {}), ["text"], 8).count() == 0


def test_query_balances_rows_across_shards(spark, sample_tables, sample_texts):
    sharded_df = queries.sharded_documents(spark, sample_tables)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == sorted(expected)
    assert_shards_follow_curve_order(rows := sharded_df.collect())
    shard_counts = Counter(row.shard for row in rows)
    assert (
        sorted(shard_counts) == list(range(8))
        and max(shard_counts.values()) - min(shard_counts.values()) <= 1
    )
