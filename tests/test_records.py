"""Record parsing, quarantine, key presence and alias precedence."""

from pyspark.sql import functions as F

from cinesift.operators.records import explode_records, key_case_clashes, records_to_table
from cinesift.plans import wiki as W
from cinesift.sources.records import parse_records, quarantine_records

# Made-up records for the test, including a cut-off one and non-objects.
RAW = [
    (0, '{"a": "x", "b": [1, "é", {"z": 1, "a": 2}], "c": null, "d": 1.50, "e": true}'),
    (1, '{"k": 1, "k": "last"}'),
    (2, '{"url": "x", "title": "abc'),
    (3, '[1, 2]'),
    (4, '"just text"'),
    (5, '  {"k": "v"}  '),
    (6, '{}'),
    (7, '{"Release Date": "a", "Release date": "b", "release date": "c"}'),
]


def raw_df(spark, rows=RAW):
    return spark.createDataFrame(rows, "pos bigint, record string")


def test_long_form_keeps_types_and_text(spark):
    got = {(r.pos, r.key): (r.value_type, r.value)
           for r in explode_records(parse_records(raw_df(spark))).collect()}
    assert got[(0, "a")] == ("string", "x")
    assert got[(0, "b")] == ("array", '[1,"é",{"z":1,"a":2}]')
    assert got[(0, "c")] == ("null", None)
    assert got[(0, "d")] == ("number", "1.5")
    assert got[(0, "e")] == ("boolean", "true")
    assert got[(1, "k")] == ("string", "last")
    assert got[(5, "k")] == ("string", "v")
    assert not any(pos == 6 for pos, _ in got)
    assert not any(pos in (2, 3, 4) for pos, _ in got)


def test_quarantine_reasons(spark):
    got = {r.pos: r.reason for r in quarantine_records(raw_df(spark)).collect()}
    assert got == {2: "invalid_json", 3: "not_object", 4: "not_object"}


def test_every_row_is_parsed_or_quarantined(spark):
    df = raw_df(spark)
    parsed = {r.pos for r in parse_records(df).select("pos").collect()}
    held = {r.pos for r in quarantine_records(df).select("pos").collect()}
    assert parsed.isdisjoint(held) and parsed | held == {r[0] for r in RAW}


def test_case_clashes(spark):
    got = key_case_clashes(parse_records(raw_df(spark))).collect()
    assert [(r.pos, r.folded, r.keys) for r in got] == [
        (7, "release date", ["Release Date", "Release date", "release date"])]


def test_records_to_table_keeps_case_variants(spark):
    table = records_to_table(parse_records(raw_df(spark)), keys=["Release Date", "Release date"])
    row = table.where("pos = 7").first()
    assert list(row) == [7, "a", "b"]


def film(pos, extra):
    import json
    body = {"imdb_link": f"https://example.invalid/title/tt{pos:07d}/"}
    body.update(extra)
    return (pos, json.dumps(body))


def test_film_filter_presence_only(spark):
    rows = [film(1, {"Director": None}), film(2, {"director": "x"}), film(3, {"Directed by": "y", "No. of episodes": None}),
            (4, '{"Director": "z"}')]
    kept = {r.pos for r in W.filter_film_records(parse_records(raw_df(spark, rows))).collect()}
    assert kept == {1}


def test_alias_precedence(spark):
    rows = [film(1, {"Story by": "s", "Screenplay by": "p", "Writer(s)": "w"}),
            film(2, {"Released": "a", "Release Date": "b", "Release date": "c"}),
            film(3, {"Length": None, "Running time": "90 min"}),
            film(4, {"Productioncompany ": ["A", "B"]})]
    got = {r.pos: r for r in W.merge_alias_keys(parse_records(raw_df(spark, rows))).collect()}
    assert got[1].writers == "s"
    assert got[2].release_date == "a"
    assert got[3].running_time is None
    assert got[4].production_companies == '["A","B"]'


def test_alias_conflicts(spark):
    rows = [film(1, {"Story by": "s", "Writer(s)": "w", "Director": "d"})]
    got = [(r.target, r.keys) for r in W.alias_conflicts(parse_records(raw_df(spark, rows))).collect()]
    assert got == [("writers", ["Story by", "Writer(s)"])]


def test_alt_titles(spark):
    rows = [film(1, {"Hepburn": "h", "McCune–Reischauer": None, "Arabic": ["x"]}), film(2, {"title": "t"})]
    got = W.collect_alt_titles(parse_records(raw_df(spark, rows))).collect()
    assert len(got) == 1
    assert got[0].alt_titles == {"Hepburn": "h", "McCune–Reischauer": None, "Arabic": '["x"]'}


def test_dedup_keeps_first_and_one_null_group(spark):
    rows = [(10, '{"Director": "a", "imdb_link": "tt0000001"}'),
            (5, '{"Director": "b", "imdb_link": "tt0000001"}'),
            (7, '{"Director": "c", "imdb_link": "none"}'),
            (3, '{"Director": "d", "imdb_link": null}')]
    got = sorted((r.pos, r.imdb_id) for r in W.dedup_wiki_records(parse_records(raw_df(spark, rows))).collect())
    assert got == [(3, None), (5, "tt0000001")]


def test_clean_wiki_arrays_and_language(spark):
    rows = [film(1, {"Directed by": ["F", "G"], "Starring": "S", "Based on": {"b": 1, "a": 2},
                     "Language": "English", "Cinematography": None, "Running time": 95})]
    row = W.clean_wiki(raw_df(spark, rows)).first()
    assert row.director == ["F", "G"]
    assert row.starring == ["S"]
    assert row.based_on == ['{"b":1,"a":2}']
    assert row.cinematography is None
    assert row.language == '"English"'
    assert row.running_time == 0.0


def test_first_present_key_reads_text_and_type_alike(spark):
    # Made-up records: a higher-ranked key holding null still wins.
    rows = [(1, '{"Length": "90 min", "Running time": "1 hour"}'),
            (2, '{"Running time": ["95 min"]}'),
            (3, '{"Length": null, "Running time": "80 min"}'),
            (4, '{"title": "x"}')]
    parsed = parse_records(spark.createDataFrame(rows, "pos bigint, record string"))
    text, kind = W.merged("running_time")
    got = {r.pos: (r.t, r.k) for r in parsed.select("pos", text.alias("t"), kind.alias("k")).collect()}
    assert got == {1: ("90 min", "string"), 2: ('["95 min"]', "array"), 3: (None, "null"), 4: (None, None)}
