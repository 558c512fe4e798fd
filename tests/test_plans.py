"""Plan shape: native valuation, partitioned windows, pushed-down scans, SQL views."""

from __future__ import annotations

from optrisk.plans import jobs
from optrisk.plans.pipeline import RiskPipeline
from optrisk.sources.tables import read_bars, read_grid


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, data_root):
    plan = _plan(jobs.contract_scoring(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_windows_are_partitioned(spark, data_root):
    for job in (jobs.rolling_volatility, jobs.volume_spikes, jobs.parse_chain_sections):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "SinglePartition" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.mid_price(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<file:string,row_no:bigint,cells:array<string>>" in plan


def test_top_n_is_limited_per_ticker_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.riskiest_contracts(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_underlyings_are_independent(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/sf0.001"
    bars, grid = read_bars(spark, data_dir), read_grid(spark, data_dir)
    whole = RiskPipeline(bars=bars, grid=grid).scored
    one = whole.select("ticker").distinct().orderBy("ticker").first().ticker
    alone = RiskPipeline(
        bars=bars.where(F.col("ticker") == one),
        grid=grid.where(F.col("file").contains(f"/{one}/")),
    ).scored
    assert sorted(map(tuple, whole.where(F.col("ticker") == one).collect())) == sorted(map(tuple, alone.collect()))


def test_replicate_rows_multiplies_exactly(spark, data_root):
    from optrisk.operators import reports

    chain = jobs.chain_ingest(spark, f"{data_root}/sf0.001").select("name", "ticker", "type", "k")
    rep = reports.replicate_rows(chain, 7)
    assert rep.count() == 7 * chain.count()
    assert rep.groupBy("name").agg({"dup": "max"}).where("`max(dup)` != 6").count() == 0


def test_command_line_runs_a_job(spark, data_root, scratch):
    from optrisk.__main__ import job_names, main

    assert "contract_scoring" in job_names() and "daily_risk_run" in job_names()
    main(["job", "risk_counts", f"{data_root}/sf0.001", f"{scratch}/counts"])
    written = spark.read.parquet(f"{scratch}/counts")
    assert sorted(map(tuple, written.collect())) == sorted(
        map(tuple, jobs.risk_counts(spark, f"{data_root}/sf0.001").collect())
    )
