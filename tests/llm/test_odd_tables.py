"""Operators and pipeline stages on empty tables, repeated rows, null keys and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obsflow.llm import queries
from tests.llm.rows import documents

#: Names that operators use for columns of their own.
CLASHING = ["key", "body", "blob", "host", "digest", "_host", "_known", "_kept", "n_dropped", "Fingerprint", "component", "contamination", "_Toxicity"]
TABLES = {
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<double>, label int",
}
JOBS = [
    queries.find_secrets, queries.pack_documents, queries.contaminated_documents, queries.clean_lines,
    queries.near_duplicate_documents, queries.license_notices, queries.toxic_documents,
]


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(request, spark, tmp_path_factory) -> str:
    """Documents without rows, or with null keys, repeated rows and clashing names."""
    path = str(tmp_path_factory.mktemp(request.param))
    docs = documents(spark)
    repeated = docs.where("doc_id > 40")
    docs = docs.union(repeated).union(repeated.withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.select("*", *[F.lit(name).alias(name) for name in CLASHING])
    docs.limit(0 if request.param == "empty" else 1000).write.parquet(f"{path}/documents.parquet")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_has_a_result(spark, folder, job):
    expected = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    rows = job(spark, folder)
    if job is queries.pack_documents:
        rows = rows.where("part = 0")
    assert sorted(map(str, rows.select("doc_id").collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=lambda x: x if isinstance(x, str) else "")
def test_stages_keep_the_columns(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).count() == 0 or name == "line_dedup"
    assert kept.select(*CLASHING).distinct().count() == min(1, docs.count())


def test_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() <= docs.count()


def test_secrets_of_versions_that_share_a_key(spark, tmp_path):
    """Made-up secrets: each version gets the findings of its own text."""
    from obsflow.llm.secret_scan import scan_history

    rows = [(1, "token = abcdef"), (1, "nothing"), (None, "  token = abcdefgh"), (None, None)]
    found = scan_history(spark.createDataFrame(rows, "k long, t string"), "k", "t", str(tmp_path / "ledger")).collect()
    assert sorted((str(r.k), [(f.start, f.end) for f in r.findings]) for r in found) == [
        ("1", []), ("1", [(0, 14)]), ("None", []), ("None", [(2, 18)]),
    ]


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    """Made-up secrets: a second run adds nothing, a new rule version only its own scans."""
    from dataclasses import replace

    from obsflow.llm.secret_scan import LEDGER, RULES, scan_history, unscanned

    ledger = str(tmp_path / "ledger")
    versions = spark.createDataFrame([(i, f"{i % 50} token = abcdef") for i in range(100)], "k long, t string")
    scans = lambda: spark.read.schema(LEDGER).parquet(ledger)
    first = sorted(scan_history(versions, "k", "t", ledger).collect())
    assert scans().count() == 50 * len(RULES)
    assert sorted(scan_history(versions, "k", "t", ledger).collect()) == first
    assert scans().count() == 50 * len(RULES)
    newer = (replace(RULES[0], version=2, min_length=7), *RULES[1:])
    assert all(not r.findings for r in scan_history(versions, "k", "t", ledger, newer).collect())
    assert scans().count() == 50 * (len(RULES) + 1) and scans().where("version = 2").count() == 50

    rows = versions.union(spark.createDataFrame([(100, "new")], "k long, t string")).toDF("key", "body")
    rows = rows.withColumn("blob", F.sha2("body", 256))
    new = unscanned(rows, rows.select("key", "blob"), scans(), RULES)
    assert [r.body for r in new.collect()] == ["new"]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
