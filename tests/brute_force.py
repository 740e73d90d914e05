"""Plain-Python statements of the wiki cleaning rules, used to check the Spark
jobs row by row.  They favour obviousness over speed and run on small inputs
only."""

from __future__ import annotations

import datetime as dt
import json
import re

MONEY_SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]
M = "|".join(MONTHS)
F1 = rf"(?:{M})\s[123]\d,\s\d{{4}}"
F2 = r"\d{4}.[01]\d.[123]\d"
F3 = rf"(?:{M})\s\d{{4}}"
F4 = r"\d{4}"
ALIASES = {
    "writers": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "release_date": ["Released", "Release Date", "Original release", "Release date"],
    "producers": ["Producer", "Produced by", "Producer(s)"],
    "production_companies": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "composers": ["Theme music composer", "Music by", "Composer(s)"],
    "country": ["Country of origin", "Country"],
    "director": ["Directed by", "Director"],
    "distributor": ["Distributed by", "Distributor"],
    "editors": ["Edited by", "Editor(s)"],
    "running_time": ["Length", "Running time"],
}
ALT = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
       "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "McCune–Reischauer", "Original title",
       "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish"]
MISSING = object()


def parse(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def quarantine_reason(text):
    try:
        value = json.loads(text)
    except ValueError:
        return "invalid_json"
    return None if isinstance(value, dict) else "not_object"


def kind(v):
    if v is MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, list):
        return "array"
    return "object"


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_text(v):
    if v is MISSING or v is None:
        return None
    return v if isinstance(v, str) else compact(v)


def joined(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return " ".join(x for x in v if isinstance(x, str))
    return None


def merged(rec, target):
    for k in ALIASES[target]:
        if k in rec:
            return rec[k]
    return MISSING


def is_film(rec):
    return (("Director" in rec or "Directed by" in rec) and "imdb_link" in rec
            and "No. of episodes" not in rec)


def title_id(rec):
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt\d{7}", link)
    return m.group(0) if m else None


def money(text):
    if text is None:
        return None
    m = re.search(f"({MONEY_SCALED})|({MONEY_GROUPED})", text, flags=re.IGNORECASE)
    if not m:
        return None
    if m.group(1):
        number = re.search(r"\d+\.?\d*", m.group(1)).group(0)
        scale = 1e9 if re.search("b", m.group(1), flags=re.IGNORECASE) else 1e6
        return float(number) * scale
    digits = re.sub(r"[$,\s]", "", m.group(2))
    try:
        return float(digits)
    except ValueError:
        return None


def budget(text):
    if text is None:
        return None
    text = re.sub(r"\$.*[-—–](?![a-z])", "$", text)
    text = re.sub(r"\[\d+\]\s*", "", text)
    return money(text)


def release_date(text):
    if text is None:
        return None
    m = re.search(f"({F1})|({F2})|({F3})|({F4})", text)
    if not m:
        return None
    tok = m.group(0)
    try:
        if m.group(1):
            name, day, year = re.match(r"(\w+)\s(\d+),\s(\d{4})", tok).groups()
            return dt.date(int(year), MONTHS.index(name) + 1, int(day))
        if m.group(2):
            return dt.date(int(tok[0:4]), int(tok[5:7]), int(tok[8:10]))
        if m.group(3):
            name, year = re.match(r"(\w+)\s(\d{4})", tok).groups()
            return dt.date(int(year), MONTHS.index(name) + 1, 1)
        return dt.date(int(tok), 1, 1)
    except ValueError:
        return None


def running_time(v):
    k = kind(v)
    if k is None or k == "null":
        return None
    if k not in ("string", "array"):
        return 0.0
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", joined(v))
    if not m:
        return 0.0
    g = [float(x) if x else 0.0 for x in m.groups()]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


def as_array(v):
    k = kind(v)
    if k is None or k == "null":
        return None
    if k == "array":
        return [x if isinstance(x, str) else (None if x is None else compact(x)) for x in v]
    return [as_text(v)]


def clean_row(pos, rec):
    def raw(key):
        return rec.get(key, MISSING)

    def string(key):
        v = raw(key)
        return v if isinstance(v, str) else None

    lang = raw("Language")
    return {
        "pos": pos, "imdb_id": title_id(rec), "url": string("url"), "imdb_link": string("imdb_link"),
        "title": string("title"),
        "box_office": money(joined(raw("Box office"))),
        "budget": budget(joined(raw("Budget"))),
        "release_date": release_date(joined(merged(rec, "release_date"))),
        "running_time": running_time(merged(rec, "running_time")),
        "language": None if lang is MISSING or lang is None else compact(lang),
        "country": as_array(merged(rec, "country")),
        "distributor": as_array(merged(rec, "distributor")),
        "producers": as_array(merged(rec, "producers")),
        "director": as_array(merged(rec, "director")),
        "starring": as_array(raw("Starring")),
        "cinematography": as_array(raw("Cinematography")),
        "editors": as_array(merged(rec, "editors")),
        "writers": as_array(merged(rec, "writers")),
        "composers": as_array(merged(rec, "composers")),
        "based_on": as_array(raw("Based on")),
    }


def clean_wiki(rows):
    """rows: iterable of (pos, record text) -> list of cleaned dicts."""
    first = {}
    for pos, text in sorted(rows):
        rec = parse(text)
        if rec is None or not is_film(rec):
            continue
        tid = title_id(rec)
        if tid not in first:
            first[tid] = (pos, rec)
    return [clean_row(pos, rec) for pos, rec in first.values()]


def kept_films(rows):
    """(pos, record) of the first film record per title id."""
    first = {}
    for pos, text in sorted(rows):
        rec = parse(text)
        if rec is None or not is_film(rec):
            continue
        first.setdefault(title_id(rec), (pos, rec))
    return sorted(first.values(), key=lambda x: x[0])


def texts(value):
    k = kind(value)
    return joined(value) if k in ("string", "array") else None


def coverage(values, patterns, flags=re.IGNORECASE):
    ts = [t for t in values if t is not None]
    hits = [[bool(re.search(p, t, flags)) for p in patterns] for t in ts]
    return {"total": len(ts), "form_one": sum(h[0] for h in hits), "form_two": sum(h[1] for h in hits),
            "both": sum(all(h) for h in hits), "neither": sum(not any(h) for h in hits)}


def collapse(t):
    return re.sub(r"\$.*[-—–](?![a-z])", "$", t)


def uncite(t):
    return re.sub(r"\[\d+\]\s*", "", t)


TARGET_KEYS = {"writers": "Writer(s)", "release_date": "Release date", "producers": "Producer(s)",
               "production_companies": "Production company(s)", "composers": "Composer(s)",
               "country": "Country", "director": "Director", "distributor": "Distributor",
               "editors": "Editor(s)", "running_time": "Running time"}


def resolved(rec):
    """A record after alias resolution and alternate-title gathering."""
    out = dict(rec)
    alt = {}
    for k in ALT:
        if k in out:
            alt[k] = out.pop(k)
    for target, srcs in ALIASES.items():
        present = [k for k in srcs if k in rec]
        for k in srcs:
            out.pop(k, None)
        if present:
            out[TARGET_KEYS[target]] = rec[present[0]]
    if alt:
        out["alt_titles"] = alt
    out["imdb_id"] = title_id(rec)
    return out
