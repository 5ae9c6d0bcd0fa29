"""Communities, recommendations, risk scores and forecasts."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import learning as L
from shelfwise.plans import reports as jobs
from shelfwise.sources.tables import read_table

import models
from conftest import sf


def union_find_components(location):
    members = models.table(location, "members")
    books = set(models.table(location, "books")["book_id"])
    ids = set(members["member_id"])
    loans = models.table(location, "loans").dropna(subset=["member_id", "book_id"])
    parent = {m: m for m in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for m, b in zip(loans["member_id"], loans["book_id"]):
        m, b = int(m), int(b)
        if m not in ids or b not in books:
            continue
        if b in first:
            ra, rb = find(first[b]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first[b] = m
    groups = {}
    for m in ids:
        groups.setdefault(find(m), []).append(m)
    return {m: min(g) for g in groups.values() for m in g}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_components_match_union_find(spark, folder):
    location = sf(folder)
    got = {r.member_id: r.component_id for r in jobs.member_interest_components(spark, location).collect()}
    assert got == union_find_components(location)


def _holdout(spark, location):
    """Hold out each member's latest loan (by issue_date, then transaction_id)
    among members with two or more distinct borrowed books."""
    members, books, loans = (read_table(spark, location, t) for t in ("members", "books", "loans"))
    known = (loans.join(members.select("member_id"), "member_id", "left_semi")
             .join(books.select("book_id"), "book_id", "left_semi"))
    multi = (known.groupBy("member_id").agg(F.countDistinct("book_id").alias("nb"))
             .filter("nb >= 2").select("member_id"))
    w = Window.partitionBy("member_id").orderBy(F.col("issue_date").desc_nulls_last(),
                                                F.col("transaction_id").desc())
    last = (known.join(multi, "member_id", "left_semi").withColumn("_r", F.row_number().over(w))
            .filter("_r = 1").select("member_id", "book_id", "transaction_id"))
    train = loans.join(last.select("transaction_id", "member_id"), ["transaction_id", "member_id"],
                       "left_anti")
    return members, books, train, last.select("member_id", "book_id")


def _hit_rate(recs, held):
    hits = recs.join(held, ["member_id", "book_id"], "left_semi").select("member_id").distinct().count()
    return hits / held.count()


def test_recommendations_meet_baseline(spark):
    members, books, train, held = _holdout(spark, sf("sf0.01"))
    ours = L.book_recommendations(members, books, train, k=10)
    baseline = L.recommend_unborrowed(members, books, train,
                                      L.rank_books(L.popularity(books, train)), 10)
    ours_rate, base_rate = _hit_rate(ours, held), _hit_rate(baseline, held)
    assert ours_rate >= 0.9 * base_rate, (ours_rate, base_rate)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_recommendation_lists_are_valid(spark, folder):
    location = sf(folder)
    recs = jobs.book_recommendations(spark, location)
    loans = read_table(spark, location, "loans")
    books = read_table(spark, location, "books")
    assert recs.join(loans.select("member_id", "book_id"), ["member_id", "book_id"],
                     "left_semi").isEmpty()
    assert recs.join(books, "book_id", "left_anti").isEmpty()
    per = recs.groupBy("member_id").agg(F.count("*").alias("n"), F.countDistinct("book_id").alias("d"),
                                        F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per.filter("n != d OR lo != 1 OR hi != n OR n > 10").isEmpty()
    qualifying = (loans.join(books.select("book_id"), "book_id", "left_semi")
                  .join(read_table(spark, location, "members").select("member_id"), "member_id",
                        "left_semi").select("member_id").distinct())
    assert per.count() == qualifying.count()
    n_books = books.count()
    short = per.filter(F.col("n") < 10)
    if n_books > 10 + loans.count():
        assert short.isEmpty()


def test_late_return_risk_scores_every_open_loan_once(spark):
    location = sf("sf0.01")
    scores = jobs.late_return_risk(spark, location, as_of="2024-12-31").toPandas()
    loans = read_table(spark, location, "loans")
    open_loans = loans.filter(F.col("return_date").isNull() & F.col("due_date").isNotNull())
    assert sorted(scores.transaction_id) == sorted(
        r[0] for r in open_loans.select("transaction_id").distinct().collect())
    assert scores.late_probability.between(0, 1).all()
    overdue = scores.due_date < dt.date(2024, 12, 31)
    assert overdue.any() and (scores.late_probability[overdue] == 1).all()


def test_late_return_risk_beats_the_overall_rate_on_held_out_loans(spark):
    """Loans out on a past day are scored from the returns before that day only."""
    location = sf("sf0.1")
    loans, archive = read_table(spark, location, "loans"), read_table(spark, location, "loan_archive")
    losses = []
    for day in (dt.date(2024, 3, 1), dt.date(2024, 6, 1), dt.date(2024, 9, 1)):
        out = loans.filter((F.col("issue_date") <= day) & (F.col("due_date") >= day) & (F.col("return_date") >= day))
        known = loans.filter(F.col("return_date") < day)
        reopened = out.withColumn("return_date", F.lit(None).cast("date"))
        scores = L.late_return_risk(known.unionByName(reopened), archive.filter(F.col("return_date") < day), as_of=day)
        late = (F.col("return_date") > F.col("due_date")).cast("int").alias("late")
        rate = known.select(F.avg(late)).scalar()
        p, late = F.col("late_probability"), F.col("late")
        truth = out.select("transaction_id", (F.col("return_date") > F.col("due_date")).alias("late")).distinct()
        loss = lambda q: F.sum(-F.log(F.when(late, q).otherwise(1 - q)))
        losses.append(scores.join(truth, "transaction_id").agg(loss(p), loss(F.lit(1.0) * rate), F.count("*")).first())
    ours, overall, n = map(sum, zip(*losses))
    assert n > 100 and ours < overall


def test_late_return_risk_without_past_returns(spark):
    """Made-up loans: one due later, one without an issue date, one overdue and listed twice."""
    rows = [(1, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 15), None), (2, 1, 1, None, dt.date(2024, 1, 15), None),
            *[(3, 1, 1, dt.date(2023, 1, 1), dt.date(2023, 1, 15), None)] * 2]
    loans = spark.createDataFrame(rows, "transaction_id int, member_id int, book_id int, issue_date date, due_date date, return_date date")
    scores = L.late_return_risk(loans, loans.limit(0), as_of="2024-01-10")
    assert sorted((r[0], r[4]) for r in scores.collect()) == [(1, 0.5), (2, 0.5), (3, 1.0)]


def test_category_demand_forecast_one_row_per_category(spark):
    location = sf("sf0.01")
    fc = jobs.category_demand_forecast(spark, location)
    rows = fc.collect()
    cats = (read_table(spark, location, "books").select("category").distinct().count())
    assert 0 < len(rows) <= cats
    assert len({r.category for r in rows}) == len(rows)
    assert all(r.forecast_loans >= 0 for r in rows)
    assert {r.forecast_month for r in rows} == {"2025-07"}


def test_short_lists_are_filled_with_unborrowed_books(spark):
    """A member who borrowed every popular book still gets k books when the
    catalogue holds never-borrowed ones (all rows made up)."""
    from shelfwise.sources.tables import load_rows
    d = dt.date(2000, 1, 1)
    books = load_rows(spark, "books", [(b, f"t{b}", None, None, d, None, None, 1, 1, None)
                                       for b in range(1, 8)])
    members = load_rows(spark, "members", [(1, "F", "L", None, None, None, None, None),
                                           (2, "G", "L", None, None, None, None, None)])
    loans = load_rows(spark, "loans", [(i, 1 + i % 2, 1 + i % 3, d, None, None, None, None)
                                       for i in range(6)])
    recs = L.book_recommendations(members, books, loans, k=3).collect()
    by_member = {}
    for r in recs:
        by_member.setdefault(r.member_id, []).append((r.rank, r.book_id))
    assert sorted(by_member[1]) == [(1, 4), (2, 5), (3, 6)]
    assert sorted(by_member[2]) == [(1, 4), (2, 5), (3, 6)]
