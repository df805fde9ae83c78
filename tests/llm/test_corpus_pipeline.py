"""The whole corpus pipeline, and the queries' derived columns, over small tables."""

import hashlib
import re
import zlib

import corpus_pipeline
from pyspark.sql import functions as F

from tests.conftest import data_dir
from walletlake.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def windows(text, size=10):
    found = words(text)
    return {tuple(found[at : at + size]) for at in range(max(1, len(found) - size + 1))} if found else set()


def test_pipeline_keeps_columns_whose_names_operators_use(spark, scratch):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = {"rejected": "own", "n_words": "own", "others": "own", "row": "own", "dotted.name": "own"}
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in own})
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows, texts = out.collect(), {row["doc_id"]: row["text"] for row in docs.collect()}
    assert len(rows) > len(texts) / 2
    for row in rows:
        assert row["text"] == texts[row["doc_id"]]
        assert all(row[name] == f"{name}{row['doc_id']}" for name in own)
    sizes = [sum(row["shard"] == shard for row in rows) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1
    benchmark = set().union(*[windows(row["text"]) for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()])
    assert not [row["doc_id"] for row in rows if windows(row["text"]) & benchmark]


def test_benchmark_passages_equal_a_plain_search(spark):
    folder = data_dir("sf0.001")
    items = {str(row["item_id"]): windows(row["text"]) for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sizes = {len(window) for item in items.values() for window in item}
    for row in queries.benchmark_passages(spark, folder).collect():
        found, hit, named = words(texts[row["doc_id"]]), set(), set()
        for size in sizes:
            for at in range(len(found) - size + 1):
                holders = [item for item, held in items.items() if tuple(found[at : at + size]) in held]
                named.update(holders)
                hit.update(range(at, at + size) if holders else ())
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(found), len(hit), len(named), bool(hit))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()


def test_shard_assignment_describes_the_texts(spark):
    folder = data_dir("sf0.001")
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.shard_assignment(spark, folder).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["size"], row["text_crc32"]) == (len(texts[row["doc_id"]]) + 1, zlib.crc32(texts[row["doc_id"]]))
