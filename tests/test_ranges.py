"""Large JSON-array and CSV files read in byte ranges; the contents are made up."""

import csv
import json
import os
import random

import pytest

from cinesift.sources.ranges import CSV, JSON_ARRAY, scan_ranges
from cinesift.sources.tables import scan_csv

PARTS = ['"', "\\", "\\\\", "[", "]", "{", "}", ",", "\n", " ", "é", "x", '\\"', "👍"]


def value(pick, deep=0):
    kind = pick.random()
    if kind < 0.6 or deep > 3:
        return "".join(pick.choice(PARTS) for _ in range(pick.randrange(9)))
    if kind < 0.8:
        return [value(pick, deep + 1) for _ in range(pick.randrange(4))]
    return {value(pick, 9): value(pick, deep + 1) for _ in range(pick.randrange(4))}


@pytest.mark.parametrize("range_bytes", [13, 200, 1 << 20])
def test_json_arrays_in_ranges_of_any_size(spark, scratch, range_bytes):
    want = {}
    for i in range(6):
        pick = random.Random(i)
        want[f"{i} a.json"] = [{"n": n, "v": value(pick)} for n in range(pick.randrange(8))]
        with open(f"{scratch}/{i} a.json", "w", encoding="utf-8") as file:
            file.write(" \n" * (i % 3) + json.dumps(want[f"{i} a.json"], ensure_ascii=i % 2 == 0, indent=i % 4 or None) + "\n" * (i % 3))
    found = {name: [] for name in want}
    for r in sorted(scan_ranges(spark, scratch, JSON_ARRAY, range_bytes).collect(), key=lambda r: (r.file, r.at)):
        found[os.path.basename(r.file)].append(json.loads(r.record))
    assert found == want


@pytest.mark.parametrize("text", [" ", "[1, 2", '["a]', "[1]]", '{"a": 1}', "[1] 2", "[1],", "x[1]", "[1] [2]", "[[1]"])
def test_what_is_no_complete_array_fails(spark, scratch, text):
    with open(f"{scratch}/bad.json", "w") as file:
        file.write(text)
    with pytest.raises(Exception, match="bad.json"):
        scan_ranges(spark, f"{scratch}/bad.json", JSON_ARRAY).collect()


@pytest.mark.parametrize("range_bytes", [37, 1 << 20])
def test_csv_records_with_line_breaks(spark, scratch, range_bytes):
    pick = random.Random(1)
    rows = [["id", "text"], *([str(i), "".join(pick.choice(['"', ",", "\n", "a", " b", "é"]) for _ in range(pick.randrange(1, 12)))] for i in range(40))]
    with open(f"{scratch}/some.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    found = sorted(scan_ranges(spark, f"{scratch}/some.csv", CSV, range_bytes).collect(), key=lambda r: r.at)
    assert [next(csv.reader([r.record])) if "\n" not in r.record else next(csv.reader(r.record.splitlines(True))) for r in found] == rows


def test_shared_csv_file_reads_like_a_whole_one(spark, scratch):
    with open(f"{scratch}/some.csv", "w", newline="") as file:
        csv.writer(file).writerows([["id", "a text"], ["1", 'said "yes",\nthen left'], ["2", "nan"], ["3", ""], ["4", "plain"]])
    whole, shared = (scan_csv(spark, f"{scratch}/some.csv", share_files=s) for s in (False, True))
    assert shared.columns == whole.columns and sorted(map(str, shared.collect())) == sorted(map(str, whole.collect()))
