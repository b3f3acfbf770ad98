"""Physical-plan properties: pushed period filters, pruned columns, group-limited top-N, no Python UDFs."""

from vigilo import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_line(plan: str, table: str) -> str:
    return next(line for line in plan.splitlines() if f"{table}.parquet" in line and "FileScan" in line)


def test_period_filter_reaches_the_scan(spark, small_dir):
    scan = _scan_line(_plan(jobs.isp_ranking_monthly(spark, small_dir)), "peer_sightings")
    assert "PushedFilters: [IsNotNull(first_notice_at), GreaterThanOrEqual(first_notice_at,2024-06-01T08:00)" in scan


def test_change_extract_scan_is_pruned(spark, small_dir):
    # The period applies to each match's newest version, so only columns (not rows) can be pruned here.
    scan = _scan_line(_plan(jobs.site_ranking_monthly(spark, small_dir)), "matches")
    assert "clip_title" not in scan and "first_notice_at" in scan


def test_top_n_uses_a_window_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in _plan(jobs.title_ranking_monthly(spark, small_dir))


def test_no_python_udf_in_report_plans(spark, small_dir):
    for name in ["site_ranking_monthly", "title_site_daily", "isp_daily", "noticed_cube", "channel_funnel_daily"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    scan = _scan_line(_plan(jobs.isp_daily(spark, small_dir)), "peer_sightings")
    assert "ip:" not in scan.split("ReadSchema")[1] and "received_at" not in scan
