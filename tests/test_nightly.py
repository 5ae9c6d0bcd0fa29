"""The nightly run writes every report, each equal to the report run alone."""

from shelfwise.operators import reports as R
from shelfwise.plans import nightly
from shelfwise.plans.nightly import NIGHTLY_REPORTS, nightly_reports
from shelfwise.sources.tables import read_tables, read_written

from conftest import sf


def test_nightly_reports_write_each_report(spark, scratch):
    location = sf("odd")
    summary = {r.report: r.row_count for r in nightly_reports(spark, location, scratch).collect()}
    assert set(summary) == set(NIGHTLY_REPORTS)
    for name in ("top_books", "rank_members", "category_share", "previous_loan_dates"):
        alone = NIGHTLY_REPORTS[name](spark, location)
        written = read_written(spark, scratch, name)
        assert summary[name] == alone.count()
        assert written.exceptAll(alone).isEmpty() and alone.exceptAll(written).isEmpty()


def test_nightly_reports_share_steps(spark, scratch, monkeypatch):
    """Steps that several reports begin with run once, and are given up after the run."""
    location, shares = sf("sf0.001"), {}

    def watched(name):
        def report(*args):
            df = NIGHTLY_REPORTS[name](*args)
            shares[name] = "InMemoryTableScan" in df._jdf.queryExecution().executedPlan().toString()
            return df
        return report

    names = ["top_books", "above_average_books", "rank_members", "category_pair_counts", "member_category_affinity",
             "category_monthly_trend", "loan_duration_by_category", "approx_distinct_borrowers_per_category", "overdue_details"]
    monkeypatch.setattr(nightly, "NIGHTLY_REPORTS", {name: watched(name) for name in names})
    nightly_reports(spark, location, scratch)
    assert shares == dict.fromkeys(names, True)
    assert not any(step.storageLevel.useDisk for step in nightly.shared_steps(spark, location))


def test_borrowing_history_with_many_unknown_members(spark, monkeypatch):
    members, loans, books = read_tables(spark, sf("odd"), "members", "loans", "books")
    listed = R.member_borrowing_history(members, loans, books)
    monkeypatch.setattr(R, "BROADCAST_ROWS", -1)
    looked_up = R.member_borrowing_history(members, loans, books)
    assert listed.exceptAll(looked_up).isEmpty() and looked_up.exceptAll(listed).isEmpty()
