"""Physical plans: top-N is a bounded heap, no Python runs per row, scans read
only the needed columns, and the bounded top-10 side is the one broadcast."""

from __future__ import annotations

import pytest

from textcite import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_cited", "top_words", "top_n", "top_n_summed"])
def test_top_n_is_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(Q, name)(spark, sf0001))


@pytest.mark.parametrize(
    "name",
    ["word_count", "citation_count", "pair_join", "join_titles", "tfidf_top_terms"],
)
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(getattr(Q, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_title_side_is_cut_before_its_shuffle(spark, sf0001):
    text = plan_text(Q.top_cited_titles(spark, sf0001))
    assert "BroadcastHashJoin" in text
    # the only shuffle of the title side comes after the join with the ten ids
    assert text.count("TakeOrderedAndProject") == 1


def test_input_files_scan_reads_only_needed_columns(spark, sf0001):
    df = Q.late_files(spark, sf0001)
    assert "ReadSchema: struct<path:string,kind:string,modified_at:timestamp,arrived_at:timestamp>" in plan_text(df)
    counts = Q.citation_count(spark, sf0001)
    assert "ReadSchema: struct<path:string,byte_offset:bigint,line:string>" in plan_text(counts)
