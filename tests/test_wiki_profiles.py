"""Wiki profiling jobs against plain-Python statements of their rules on the
full test tables."""

import json
import re

import duckdb
import pytest

import brute_force as B
from cinesift.jobs import wiki as WJ


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    import os
    folder = request.param
    if folder == "odd":
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
        if not os.path.isdir(d):
            d = os.path.join(data_root, "odd")
    else:
        d = f"{data_root}/{folder}"
    rows = duckdb.sql(f"select pos, record from '{d}/wiki_records.parquet'").fetchall()
    return d, rows, B.kept_films(rows)


def by_pattern(df):
    return {r.pattern: r.texts for r in df.collect()}


def test_pattern_coverage(spark, case):
    d, rows, kept = case
    box = [B.texts(r.get("Box office", B.MISSING)) for _, r in kept]
    assert by_pattern(WJ.box_office_pattern_coverage(spark, d)) == B.coverage(box, [B.MONEY_SCALED, B.MONEY_GROUPED])
    bud = [B.texts(r.get("Budget", B.MISSING)) for _, r in kept]
    cleaned = [None if t is None else B.uncite(B.collapse(t)) for t in bud]
    assert by_pattern(WJ.budget_pattern_coverage(spark, d)) == B.coverage(cleaned, [B.MONEY_SCALED, B.MONEY_GROUPED])
    rt = [t for t in (B.texts(B.merged(r, "running_time")) for _, r in kept) if t is not None]
    assert by_pattern(WJ.running_time_pattern_coverage(spark, d)) == {
        "total": len(rt),
        "minutes_only": sum(bool(re.fullmatch(r"\d*\s*minutes", t, re.IGNORECASE)) for t in rt),
        "starts_with_m": sum(bool(re.match(r"\d*\s*m", t, re.IGNORECASE)) for t in rt)}


def test_unmatched_and_flags(spark, case):
    d, rows, kept = case
    want = {p: B.texts(r.get("Box office", B.MISSING)) for p, r in kept}
    want = {p: t for p, t in want.items() if t is not None and not re.search(B.MONEY_SCALED, t, re.I)
            and not re.search(B.MONEY_GROUPED, t, re.I)}
    assert {r.pos: r.text for r in WJ.box_office_unmatched(spark, d).collect()} == want
    flags = {}
    for p, r in kept:
        t = B.texts(r.get("Budget", B.MISSING))
        if t is not None:
            c = B.collapse(t)
            flags[p] = (bool(re.search(B.MONEY_SCALED, c, re.I)), bool(re.search(B.MONEY_GROUPED, c, re.I)))
    assert {r.pos: (r.form_one, r.form_two) for r in WJ.budget_form_flags(spark, d).collect()} == flags
    odd = {}
    for p, r in kept:
        v = B.merged(r, "running_time")
        k = B.kind(v)
        if k is None or k == "null":
            continue
        if k not in ("string", "array"):
            odd[p] = B.compact(v)
        elif not re.match(r"\d*\s*m", B.joined(v), re.IGNORECASE):
            odd[p] = B.joined(v)
    assert {r.pos: r.text for r in WJ.running_time_unmatched(spark, d).collect()} == odd


def test_non_string_values_and_coverage_summary(spark, case):
    d, rows, kept = case
    fields = {"Box office": lambda r: r.get("Box office", B.MISSING), "Budget": lambda r: r.get("Budget", B.MISSING),
              "Release date": lambda r: B.merged(r, "release_date"),
              "Running time": lambda r: B.merged(r, "running_time")}
    want = {}
    for p, r in kept:
        for name, get in fields.items():
            v = get(r)
            if B.kind(v) not in (None, "null", "string"):
                want[(p, name)] = (B.kind(v), B.compact(v))
    got = {(r.pos, r.key): (r.value_type, r.value) for r in WJ.non_string_wiki_values(spark, d).collect()}
    assert got == want
    parsers = {"box_office": (fields["Box office"], lambda v: B.money(B.texts(v))),
               "budget": (fields["Budget"], lambda v: B.budget(B.texts(v))),
               "release_date": (fields["Release date"], lambda v: B.release_date(B.texts(v))),
               "running_time": (fields["Running time"], B.running_time)}
    summary = {r.field: (r.present, r.parsed, r.unparsed) for r in WJ.parse_coverage_summary(spark, d).collect()}
    for name, (get, parse) in parsers.items():
        vals = [get(r) for _, r in kept if B.kind(get(r)) in ("string", "array")]
        ok = [v for v in vals if parse(v) is not None and (name != "running_time" or parse(v) != 0)]
        assert summary[name] == (len(vals), len(ok), len(vals) - len(ok)), name


def test_prune_sparse_keys(spark, case):
    d, rows, kept = case
    res = [B.resolved(r) for _, r in kept]
    n = len(res)
    fields = set().union(*[set(r) for r in res]) if res else set()
    want = {}
    for f in fields:
        nulls = sum(1 for r in res if r.get(f) is None)
        want[f] = (nulls, n, nulls < 0.9 * n)
    got = {r.field: (r.null_count, r.rows, r.kept) for r in WJ.prune_sparse_wiki_keys(spark, d).collect()}
    assert got == want


def test_alias_conflicts_alt_titles_and_clashes(spark, case):
    d, rows, _ = case
    valid = {p: B.parse(t) for p, t in rows}
    valid = {p: r for p, r in valid.items() if r is not None}
    want = {}
    for p, r in valid.items():
        for target, srcs in B.ALIASES.items():
            present = [k for k in srcs if k in r]
            if len(present) >= 2:
                want[(p, target)] = present
    assert {(r.pos, r.target): r["keys"] for r in WJ.alias_conflicts(spark, d).collect()} == want
    alt = {p: {k: B.as_text(r[k]) for k in B.ALT if k in r} for p, r in valid.items()}
    assert {r.pos: r.alt_titles for r in WJ.collect_alt_titles(spark, d).collect()} == {p: a for p, a in alt.items() if a}
    clashes = {}
    for p, r in valid.items():
        groups = {}
        for k in r:
            groups.setdefault(k.lower(), set()).add(k)
        for f, ks in groups.items():
            if len(ks) >= 2:
                clashes[(p, f)] = sorted(ks)
    assert {(r.pos, r.folded): r["keys"] for r in WJ.wiki_key_case_clashes(spark, d).collect()} == clashes


def test_alt_title_census(spark, case):
    d, rows, kept = case
    want = {}
    for _, r in kept:
        for k in B.ALT:
            if k in r:
                n, odd = want.get(k, (0, 0))
                want[k] = (n + 1, odd + (B.kind(r[k]) != "string"))
    got = {r.key: (r.records, r.non_string) for r in WJ.wiki_alt_title_census(spark, d).collect()}
    assert got == want


def test_per_record_parsers_and_key_profiles(spark, case):
    d, rows, kept = case
    valid = {p: B.parse(t) for p, t in rows}
    valid = {p: r for p, r in valid.items() if r is not None}
    box = {r.pos: r.box_office for r in WJ.parse_box_office(spark, d).collect()}
    assert box == {p: B.money(B.texts(r.get("Box office", B.MISSING))) for p, r in valid.items()}
    bud = {r.pos: r.budget for r in WJ.parse_budget(spark, d).collect()}
    assert bud == {p: B.budget(B.texts(r.get("Budget", B.MISSING))) for p, r in valid.items()}
    dates = {r.pos: r.release_date for r in WJ.parse_release_dates(spark, d).collect()}
    assert dates == {p: B.release_date(B.texts(B.merged(r, "release_date"))) for p, r in valid.items()}
    ids = {r.pos: r.imdb_id for r in WJ.extract_imdb_ids(spark, d).collect()}
    assert ids == {p: B.title_id(r) for p, r in valid.items()}
    dedup = {r.pos: r.imdb_id for r in WJ.dedup_wiki_records(spark, d).collect()}
    assert dedup == {p: B.title_id(r) for p, r in kept}
    n = len(valid)
    keys = {k for r in valid.values() for k in r}
    want = {}
    for k in keys:
        present = sum(1 for r in valid.values() if k in r)
        non_null = sum(1 for r in valid.values() if r.get(k) is not None)
        want[k] = (n, present, non_null, n - non_null)
    got = {r.key: (r.records, r.present, r.non_null, r.null_count) for r in WJ.wiki_null_profile(spark, d).collect()}
    assert got == want
    census = {}
    for r in valid.values():
        for k, v in r.items():
            census[(k, B.kind(v))] = census.get((k, B.kind(v)), 0) + 1
    assert {(r.key, r.value_type): r.records for r in WJ.wiki_key_census(spark, d).collect()} == census


def _same_value(got, want):
    if want is B.MISSING or want is None:
        return got is None
    if isinstance(want, str):
        return got == want
    return got is not None and json.loads(got) == want


def test_records_to_table_one_column_per_key(spark, case, scratch):
    d, rows, _ = case
    valid = {p: B.parse(t) for p, t in rows}
    valid = {p: r for p, r in valid.items() if r is not None}
    table = WJ.wiki_records_to_table(spark, d)
    keys = {k for r in valid.values() for k in r}
    named = {f.metadata["key"]: f.name for f in table.schema.fields[1:]}
    assert table.columns[0] == "pos" and set(named) == keys
    table.write.parquet(f"{scratch}/wide")  # names must be distinct whatever their case
    got = {r["pos"]: {k: r[name] for k, name in named.items()} for r in spark.read.parquet(f"{scratch}/wide").collect()}
    assert set(got) == set(valid)
    for p, rec in valid.items():
        for k in keys:
            assert _same_value(got[p][k], rec.get(k, B.MISSING)), (p, k)


def test_slices_by_rank(spark, case):
    d, rows, _ = case
    ordered = sorted(rows, key=lambda r: r[0])
    n = len(ordered)
    want = set()
    for name, ranks in (("head", range(0, 5)), ("tail", range(max(n - 5, 0), n)),
                        ("middle", range(3600, 3605))):
        want |= {(name, i, ordered[i][0], ordered[i][1]) for i in ranks if 0 <= i < n}
    got = [tuple(r) for r in WJ.slice_wiki_records(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == want
