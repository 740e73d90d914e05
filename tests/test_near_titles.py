"""Films listed twice, against edit distances over all pairs."""

import datetime
import random
from itertools import combinations

import pytest

from cinesift.jobs.catalog import clean_catalog, duplicate_films
from cinesift.plans import near_titles

COLUMNS = "id bigint, title string, release_date date"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def brute_force(rows):
    films = {(i, " ".join(t.lower().split()), d.year) for i, t, d in rows if i is not None and t and t.split() and d}
    found = {}
    for (i, t, y), (j, u, z) in combinations(sorted(films), 2):
        if i != j and abs(y - z) <= 1 and abs(len(t) - len(u)) <= 2:
            n = edits(t, u)
            if n <= 2 and 5 * n <= max(len(t), len(u)):
                found[i, j] = min(n, found.get((i, j), 9))
    return {(i, j, n) for (i, j), n in found.items()}


def altered(title, pick):
    letters = list(title)
    for _ in range(pick.randrange(4)):
        at = pick.randrange(len(letters) + 1)
        letters[at:at + pick.randrange(2)] = pick.choice(["", "é", "a", "𝒳"])
    return "".join(letters)


@pytest.mark.parametrize("length", [3, 6, 11, 23, 25, 90])
def test_altered_titles(spark, length):
    pick = random.Random(length)
    rows = []
    for _ in range(12):
        title = "".join(pick.choice("abcde é") for _ in range(length + pick.randrange(3)))
        rows += [(pick.randrange(200), altered(title, pick), datetime.date(1990 + pick.randrange(3), 5, 1)) for _ in range(8)]
    rows += [(1, None, datetime.date(1990, 1, 1)), (None, "abcdef", datetime.date(1990, 1, 1)), (2, "abcdef", None),
             (3, "  ", datetime.date(1990, 1, 1)), (4, " Up ", datetime.date(1990, 1, 1)), (5, "up", datetime.date(1991, 1, 1))]
    found = near_titles.duplicate_films(spark.createDataFrame(rows + rows[:5], COLUMNS)).collect()
    assert {tuple(r) for r in found} == brute_force(rows) and len(found) == len({(r.first_id, r.second_id) for r in found})
    assert (4, 5, 0) in {tuple(r) for r in found}


def test_catalogue(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [tuple(r) for r in clean_catalog(spark, folder).select("id", "title", "release_date").collect()]
        assert {tuple(r) for r in duplicate_films(spark, folder).collect()} == brute_force(rows)


def test_keys_of_titles_are_not_broadcast(spark, scratch):
    spark.createDataFrame([("a title", 1990)], "title string, year int").write.parquet(scratch + "/titles")
    plan = near_titles.near_titles(spark.read.parquet(scratch + "/titles"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
