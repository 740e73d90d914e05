"""Film scores against the normal equations solved in full, on made-up ratings."""

import random

import numpy as np
import pytest

from cinesift.plans import fair_scores as plan
from cinesift.plans.fair_scores import fair_scores

COLUMNS = "userId bigint, movieId bigint, rating double"


def solved(rows, damping):
    users, films = (sorted({r[i] for r in rows}) for i in (0, 1))
    left, right = np.eye(len(users) + len(films)) * damping, np.zeros(len(users) + len(films))
    mean = sum(r[2] for r in rows) / len(rows)
    for user, film, rating in rows:
        both = [users.index(user), len(users) + films.index(film)]
        left[np.ix_(both, both)] += 1
        right[both] += rating - mean
    numbers = np.linalg.solve(left, right)[len(users):]
    return dict(zip(films, mean + numbers))


@pytest.mark.parametrize("damping, ratings", [(10.0, 400), (0.5, 3000)])
def test_scores_are_exact(spark, scratch, damping, ratings):
    pick = random.Random(ratings)
    rows = [(pick.randrange(12) ** 2 * 10**12, 7 if pick.random() < 0.3 else pick.randrange(40), pick.randrange(1, 11) / 2) for _ in range(ratings)]
    found = fair_scores(spark.createDataFrame(rows, COLUMNS), scratch + "/steps", damping).collect()
    exact = solved(rows, damping)
    assert {r.movieId for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        own = [x[2] for x in rows if x[1] == r.movieId]
        assert abs(r.score - exact[r.movieId]) < 1e-4 and r.ratings == len(own) and r.mean_rating == pytest.approx(sum(own) / len(own))


def test_equal_ratings_and_none(spark, scratch):
    same = fair_scores(spark.createDataFrame([(u, f, 3.5) for u in range(3) for f in range(4)], COLUMNS), scratch + "/same")
    assert {r.score for r in same.collect()} == {3.5}
    assert fair_scores(spark.createDataFrame([], COLUMNS), scratch + "/none").count() == 0


def test_scores_are_exact_over_several_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(plan, "SMALL_PART", 100)
    pick = random.Random(5)
    rows = [(pick.randrange(40), pick.randrange(15) if pick.random() < 0.9 else pick.randrange(15, 60), pick.randrange(1, 11) / 2) for _ in range(900)]
    found = {r.movieId: r for r in fair_scores(spark.createDataFrame(rows, COLUMNS), scratch + "/steps").collect()}
    assert max(len(r.parts) for r in spark.read.parquet(scratch + "/steps/step-0").collect()) > 3
    exact = solved(rows, 10.0)
    assert found.keys() == exact.keys()
    assert all(abs(found[film].score - exact[film]) < 1e-4 and found[film].ratings == sum(r[1] == film for r in rows) for film in exact)


def test_steps_leave_the_ratings_in_place(spark):
    rated = plan.in_parts(spark.range(1000).selectExpr("id % 90 userId", "id % 7 movieId", "3.5D rating"), 5).persist()
    try:
        rated.count()
        films = spark.range(7).selectExpr("id movieId", "array(0, 1, 2, 3, 4) parts", "1D way")
        step = plan.pulled_through_users(rated, films, 5, 10.0)
        text = step._jdf.queryExecution().executedPlan().toString()
        above_ratings = text[:text.index("InMemoryTableScan")]
        shuffles = [line for line in above_ratings.splitlines() if "Exchange" in line]
        assert len(shuffles) == 1 and "movieId" in shuffles[0]  # the sums of the parts, per film
        assert sum(r.of_users for r in step.collect()) == pytest.approx(sum(n * n / (n + 10) for n in [12] * 10 + [11] * 80))
    finally:
        rated.unpersist()
