import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketmill.llm import jobs
from marketmill.llm.sharding import shard_by_bytes, write_shards
from tests.comparison import assert_same_rows, executed_plan
from tests.llm.corpus import read_rows


def test_shards_are_balanced_by_bytes_with_contiguous_slots(spark, corpus):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus)]
    result = jobs.byte_shards(spark, corpus).collect()
    shards = defaultdict(list)
    assert_same_rows(
        [row[:3] for row in result],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    for row in result:
        shards[row.shard].append(row)
    assert shards.keys() <= set(range(16))
    target_bytes = sum(row.size for row in result) / 16
    max_doc_bytes = max((row.size for row in result), default=0)
    for shard in range(16):
        assert sorted(row.slot for row in shards[shard]) == list(
            range(len(shards[shard]))
        )
        assert (
            abs(sum(row.size for row in shards[shard]) - target_bytes) <= max_doc_bytes
        )


def test_skewed_keys_are_sorted_with_one_shuffle_and_no_python_udfs(spark, tmp_path):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "repeat('x', id % 9) AS text")
    sharded = shard_by_bytes(docs, 5, key=F.expr("nullif(pow(doc_id, 4), 0)"))
    assert len(re.findall("Exchange|Python|Arrow", executed_plan(sharded))) == 1
    write_shards(sharded, str(tmp_path / "shards"))
    rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert rows["doc_id"].tolist() == list(range(40_000))
    assert rows.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [rows["size"].sum() / 5] * 5, rel=0.001
    )


def test_hot_key_with_identical_text_is_split_across_shards(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "'same' AS text")
    sharded = shard_by_bytes(docs, 9, key=F.expr("if(doc_id % 3 = 0, 5, doc_id)"))
    assert_same_rows(
        sharded.groupBy("shard").count(), [(shard, 1000) for shard in range(9)]
    )


@pytest.mark.parametrize("key", [None, "-1 - doc_id"])
def test_heavily_duplicated_row_is_split_across_shards(spark, key):
    docs = spark.range(2700).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    sharded = shard_by_bytes(docs, 9, key=F.expr(key) if key else None).collect()
    assert_same_rows([(row.doc_id, row.text) for row in sharded], docs)
    assert sorted((row.shard, row.slot) for row in sharded) == [
        divmod(position, 300) for position in range(2700)
    ]
