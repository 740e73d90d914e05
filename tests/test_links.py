"""Links from films to genres, companies, countries, languages and collections."""

import pytest

from cinesift.jobs.catalog import clean_catalog, load_catalog_links
from cinesift.plans.links import NESTED, links_of, nested_values, read_links, unreadable


@pytest.mark.parametrize("text, links", [
    (None, []), ("", []), (" \n", []), ("[]", []), (" [ ] ", []),
    ("[{'id': 1, 'name': 'Drama'}, {'name': '', 'id': '2', 'more': None}]", [("1", "Drama"), ("2", "")]),
    ("""[{'id': 1, 'name': "Bob's"}, {'id': 2, 'name': 'Bob\\'s \\xe9'}]""", [("1", "Bob's"), ("2", "Bob's é")]),
    ("[{'id': 1}]", None), ("[{'id': 1, 'name': None}]", None), ("[{'id': True, 'name': 'x'}]", None), ("[{'id': 1, 'name': 'x'}, 3]", None),
    ("{'id': 1, 'name': 'x'}", None), ("[{'id': 1, 'name': 'x'", None), ("False", None), ("/poster.jpg", None),
    ("[{'id': 1, 'name': '\\ud800'}]", None), ("[" * 5000, None)])
def test_lists(text, links):
    assert read_links(text, "id", True) == links


def test_one_object():
    assert read_links("{'id': 9, 'name': 'Trilogy'}", "id", False) == [("9", "Trilogy")]
    assert read_links("[{'id': 9, 'name': 'Trilogy'}]", "id", False) is None
    assert read_links("{}", "id", False) is None


def test_repeats_and_unreadable_texts(spark):
    blank = {n.column: None for n in NESTED}
    rows = [{"id": 1, **blank, "genres": "[{'id': 1, 'name': 'Drama'}, {'id': 1, 'name': 'Drama'}]"},
            {"id": 1, **blank, "genres": "[{'id': 1, 'name': 'Drama'}]", "spoken_languages": "broken"},
            {"id": None, **blank, "genres": "[{'id': 3, 'name': 'War'}]"}]
    values = nested_values(spark.createDataFrame(rows, "id bigint, " + ", ".join(f"{c} string" for c in blank)))
    assert [tuple(r) for r in links_of(values).collect()] == [(1, "genre", "1", "Drama")]
    assert [tuple(r) for r in unreadable(values).collect()] == [(1, "spoken_languages", "broken")]


def test_catalogue(spark, sf001, scratch):
    expected, aside = set(), set()
    for row in clean_catalog(spark, sf001).where("id is not null").collect():
        for n in NESTED:
            links = read_links(row[n.column], n.code, n.many)
            if links is None:
                aside.add((row.id, n.column, row[n.column]))
            expected |= {(row.id, n.kind, *link) for link in links or []}
    found = [tuple(r) for r in load_catalog_links(spark, sf001, scratch + "/links").collect()]
    assert expected and set(found) == expected and len(found) == len(expected)
    assert {tuple(r) for r in spark.read.parquet(scratch + "/links/unreadable_links").collect()} == aside
