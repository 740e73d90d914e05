"""Probabilities of matched pairs, on made-up films of which some are paired wrongly."""

import datetime
import random

import pytest

from cinesift.jobs.movies import join_wiki_catalog, judge_film_matches
from cinesift.plans.match_odds import agreement_pattern, with_match_probability

COLUMNS = ("n int, title_wiki string, release_date_wiki date, running_time double, budget_wiki double, box_office double, "
           "title_kaggle string, release_date_kaggle date, runtime double, budget_kaggle double, revenue double")


def film(pick):
    return (f"The {pick.choice('ABCDEFGH')} of {pick.randrange(10**6)}", datetime.date(1930, 1, 1) + datetime.timedelta(pick.randrange(30000)),
            float(pick.randrange(80, 130)), pick.randrange(1, 60) * 1e6, pick.randrange(1, 300) * 1e6)


def judged(spark, rows):
    found = with_match_probability(spark.createDataFrame(rows, COLUMNS).select("n", agreement_pattern().alias("pattern")))
    return {r.n: r.probability for r in found.collect()}


@pytest.mark.parametrize("wrong_share", [0.05, 0.2])
def test_wrong_pairs_are_told_from_right_ones(spark, wrong_share):
    pick = random.Random(5)
    films = [film(pick) for _ in range(1000)]
    wrong = set(pick.sample(range(1000), int(1000 * wrong_share)))
    rows = [(n, *films[pick.randrange(1000) if n in wrong else n], *films[n]) for n in range(1000)]
    rows.append((1000, *[None] * 5, None, None, 0.0, 0.0, float("nan")))
    found = judged(spark, rows)
    assert sum(found[n] < 0.5 for n in wrong) >= 0.95 * len(wrong)
    assert all(found[n] > 0.5 for n in range(1000) if n not in wrong)
    assert 0.5 < found[1000] < 1  # nothing known: as probable as any pair


def test_no_pairs_and_one_pair(spark):
    assert judged(spark, []) == {}
    one = film(random.Random(1))
    assert judged(spark, [(1, *one, f" {one[0].upper()} ", *one[1:])])[1] > 0.5


def test_every_pair_is_judged(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        found = judge_film_matches(spark, folder)
        assert found.columns == ["imdb_id", "pos", "kaggle_id", "probability"]
        keys = ["imdb_id", "pos", "kaggle_id"]
        assert found.select(keys).exceptAll(join_wiki_catalog(spark, folder).select(keys)).count() == 0
        assert found.where("probability between 0 and 1").count() == join_wiki_catalog(spark, folder).count()
