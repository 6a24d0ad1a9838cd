"""The filter audit against its definition in SQL, on stored and on odd rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from lakeloom.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters, document_filter_audit, measure
from tests.conftest import assert_same_rows
from tests.llm.texts import doc_table, odd_rows


def test_measures_of_odd_texts():
    texts = ["", " \t ", "One  two\ttwo\n", "É#é|", "A\x85B C\xa0D", "a" * 300]
    expected = [(len(t.encode().split()), len(set(t.encode().split())), len(t), sum("A" <= c <= "Z" for c in t), sum(c in "#$%&*|" for c in t)) for t in texts]
    assert [tuple(row) for row in measure([t.encode() for t in texts]).tolist()] == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_definition(spark, sf_small, folder):
    folder = os.path.join(os.path.dirname(sf_small), folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(document_filter_audit(spark, folder), con, FILTER_AUDIT_SQL)


def test_odd_rows(spark):
    long_text = "Word and more. " * 300
    rows = [*odd_rows(), (20, "$ A"), (21, "$ A"), (21, "$ A"), (22, long_text), (None, long_text), (23, long_text)]
    docs = doc_table(spark, rows).selectExpr("*", "if(doc_id % 2 = 0, 'even', null) as source", "1 as part", "2 as n", "3 as measured")
    labels = spark.createDataFrame([(20, 1, 0), (20, 0, 1), (21, 1, None), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "source").toArrow())
    con.register("labels", labels.toArrow())
    assert_same_rows(audit_filters(docs, labels), con, FILTER_AUDIT_SQL)


def test_no_documents(spark):
    docs = doc_table(spark, []).selectExpr("*", "'x' as source")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
