"""File readers: CSV with awkward quoting, JSON arrays and JSON Lines."""

import json
import os

from pyspark.sql import functions as F

from cinesift.sources.records import parse_records, quarantine_records, scan_json_records
from cinesift.sources.tables import read_catalog, read_ratings, read_wiki_records, scan_csv


def test_csv_quotes_newlines_and_na(spark, scratch):
    path = os.path.join(scratch, "cat.csv")
    # Made-up catalogue lines for the test: a quoted comma, a doubled quote,
    # a line break inside a field and missing-value tokens.
    with open(path, "w") as f:
        f.write('adult,id,overview,budget\n')
        f.write('False,1,"He said ""hi"", then left",0\n')
        f.write('False,2,"two\nlines",NA\n')
        f.write('True,3,,null\n')
    rows = scan_csv(spark, path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("False", "1", 'He said "hi", then left', "0"),
                                        ("False", "2", "two\nlines", None),
                                        ("True", "3", None, None)]


def test_catalog_csv_has_all_columns_as_text(spark, scratch):
    path = os.path.join(scratch, "movies_metadata.csv")
    with open(path, "w") as f:
        f.write("adult,id,imdb_id,title,budget,video\n")
        f.write("False,862,tt0114709,Toy Story,30000000,False\n")
    df = read_catalog(spark, path)
    assert len(df.columns) == 24 and set(dict(df.dtypes).values()) == {"string"}
    row = df.first()
    assert (row.id, row.budget, row.popularity) == ("862", "30000000", None)


def test_ratings_csv_schema(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,31,2.5,1260759144\n,32,,\n")
    df = read_ratings(spark, path)
    assert df.dtypes == [("userId", "bigint"), ("movieId", "bigint"), ("rating", "double"), ("timestamp", "bigint")]
    assert [tuple(r) for r in df.collect()] == [(1, 31, 2.5, 1260759144), (None, 32, None, None)]


def test_json_array_files_keep_order(spark, scratch):
    folder = os.path.join(scratch, "wiki")
    os.makedirs(folder)
    # Made-up infobox records for the test, one array per file.
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"title": "x", "Director": "d", "imdb_link": "tt0000001"},
                   {"title": "é", "Budget": ["$1 million", 2]}, 5], f, ensure_ascii=False, indent=2)
    with open(os.path.join(folder, "b.json"), "w") as f:
        json.dump([{"title": "y"}], f)
    raw = scan_json_records(spark, folder)
    rows = raw.orderBy("pos").collect()
    assert [json.loads(r.record) for r in rows] == [
        {"title": "x", "Director": "d", "imdb_link": "tt0000001"},
        {"title": "é", "Budget": ["$1 million", 2]}, 5, {"title": "y"}]
    assert [r.pos.item for r in rows] == [0, 1, 2, 0]
    parsed = parse_records(raw)
    assert parsed.count() == 3
    assert [r.reason for r in quarantine_records(raw).collect()] == ["not_object"]
    assert rows[1].record == '{"title":"é","Budget":["$1 million",2]}'


def test_json_lines(spark, scratch):
    path = os.path.join(scratch, "wiki.jsonl")
    # Made-up records for the test, one of them cut off.
    with open(path, "w") as f:
        f.write('{"title": "a"}\n{"title": "b", "year": 1999}\n{"title": "c\n')
    raw = read_wiki_records(spark, path)
    rows = raw.orderBy("pos").collect()
    assert [r.record for r in rows] == ['{"title": "a"}', '{"title": "b", "year": 1999}', '{"title": "c']
    assert [r.reason for r in quarantine_records(raw).collect()] == ["invalid_json"]
    kinds = parse_records(raw).select(F.col("kinds")["year"].alias("k")).collect()
    assert sorted(str(r.k) for r in kinds) == ["None", "number"]
