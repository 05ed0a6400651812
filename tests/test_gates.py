"""Gates that fail a run on bad or missing files."""

import pytest

from tickloom.operators import quality
from tickloom.plans import market_jobs
from tickloom.sources.bar_files import read_aliases, read_bar_files


def test_quality_gate_names_a_failing_file(spark, sf01):
    report = market_jobs.quality_report(spark, sf01).collect()
    failing = {r.path for r in report if not r.success}
    with pytest.raises(quality.QualityGateError) as failure:
        market_jobs.quality_report(spark, sf01, gate=True)
    assert any(path in str(failure.value) for path in failing)
    good = [r.path for r in report if r.success]
    lines = read_bar_files(spark, sf01)
    passed = quality.quality_gate(quality.quality_report(lines.where(lines.path.isin(good))))
    assert good and {r.path for r in passed.collect()} == set(good)


def test_retention_gate_names_a_missing_file(spark, sf01):
    lines, aliases = read_bar_files(spark, sf01, ["path"]), read_aliases(spark, sf01)
    whole = quality.retention_check(lines, aliases)
    assert quality.retention_gate(whole).count() == whole.where("exists").count() > 0
    one = lines.agg({"path": "min"}).first()[0]
    report = quality.retention_check(lines.where(lines.path == one), aliases)
    missing = {f"{r.symbol}/{r.label}" for r in report.collect() if not r.exists}
    with pytest.raises(quality.QualityGateError) as failure:
        quality.retention_gate(report)
    assert any(name in str(failure.value) for name in missing)
