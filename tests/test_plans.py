"""Physical plans stay inside the JVM, prune columns at the scan and shuffle little."""

from __future__ import annotations

import re

import pytest

from exposure_stats import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small):
    for job in (jobs.national_mean, jobs.lognormal_summary, jobs.rule_impact, jobs.fit_gamma,
                jobs.log_histogram, jobs.national_mean_by_canton):
        plan = _plan(job(spark, small))
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_national_mean_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.national_mean(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    register = [s for s in schemas if "measurement_type" in s]
    assert register, plan
    for schema in register:
        for unused in ("egid", "exposure", "room_type", "start_date", "end_date"):
            assert unused + ":" not in schema


def test_national_mean_scans_register_once(spark, small):
    plan = _plan(jobs.national_mean(spark, small))
    assert plan.count("radon_readings.parquet") == 1


def test_cutoff_filter_is_not_pushed_below_remediation(spark, small):
    plan = _plan(jobs.national_mean_historical(spark, small))
    assert "end_date" not in "".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))


def _depth(line: str) -> int:
    marker = line.find("+- ")
    return marker if marker >= 0 else 0


def _ancestors(lines: list[str], index: int) -> list[str]:
    """Operator lines from the given node up to the root of a tree-string plan."""
    chain, depth = [], _depth(lines[index])
    for line in reversed(lines[:index]):
        if _depth(line) < depth:
            chain.append(line.strip())
            depth = _depth(line)
    return chain


def _register_rows_never_shuffled(plan: str) -> bool:
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines)
             if "Scan parquet" in line and "measurement_type" in line]
    assert scans, plan
    for i in scans:
        for op in _ancestors(lines, i):
            if "HashAggregate" in op or "BroadcastExchange" in op:
                break
            assert not op.startswith(("+- Exchange", ":- Exchange", ":  +- Exchange", "Exchange")) \
                and "Exchange hashpartitioning" not in op and "Exchange SinglePartition" not in op, (
                    f"raw register rows reach a shuffle: {op}")
    return True


def test_weighted_means_and_audits_aggregate_before_any_shuffle(spark, small):
    for job in (jobs.national_mean, jobs.national_mean_by_canton, jobs.national_mean_comparison,
                jobs.rule_impact, jobs.rule_impact_by_canton, jobs.town_summary):
        assert _register_rows_never_shuffled(_plan(job(spark, small)))


def test_raw_shuffle_is_detected(spark, small):
    raw = spark.read.parquet(f"{small}/radon_readings.parquet").repartition(4, "building_id")
    with pytest.raises(AssertionError, match="raw register rows reach a shuffle"):
        _register_rows_never_shuffled(_plan(raw.groupBy("town_id", "measurement_type").count()))
