"""Scraped infobox records to one typed row per film.

Steps: keep film pages (a director key, a title link, no episode count),
merge alias keys by precedence, gather alternate titles, extract the title id,
keep the first record per id in dump order, and parse money, dates and
running times.  Everything before the dedup is per record (no shuffle); the
dedup is one aggregate combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions import records as R
from cinesift.functions import text as T
from cinesift.operators.aggregates import dedup_first
from cinesift.operators.filters import keep_rows
from cinesift.operators.records import collect_into_map, first_present, first_present_key, present_keys
from cinesift.sources.records import parse_records

DIRECTOR_KEYS = ["Director", "Directed by"]
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Alternate-title keys gathered into one map; "McCune-Reischauer" is accepted
# with a hyphen and with an en dash.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
    "Hepburn", "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "McCune–Reischauer",
    "Original title", "Polish", "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]

# Merged fields: output name -> (field key, source keys highest precedence
# first).  The field's own key is always the last source.
ALIASES = {
    "writers": ("Writer(s)", ["Written by", "Story by", "Screenplay by", "Screen story by",
                              "Adaptation by", "Writer(s)"]),
    "release_date": ("Release date", ["Released", "Release Date", "Original release",
                                      "Release date"]),
    "producers": ("Producer(s)", ["Producer", "Produced by", "Producer(s)"]),
    "production_companies": ("Production company(s)", ["Productioncompany ", "Productioncompanies ",
                                                       "Production company(s)"]),
    "composers": ("Composer(s)", ["Theme music composer", "Music by", "Composer(s)"]),
    "country": ("Country", ["Country of origin", "Country"]),
    "director": ("Director", ["Directed by", "Director"]),
    "distributor": ("Distributor", ["Distributed by", "Distributor"]),
    "editors": ("Editor(s)", ["Edited by", "Editor(s)"]),
    "running_time": ("Running time", ["Length", "Running time"]),
}

# Array columns of the cleaned table: merged fields, then raw keys.
MERGED_ARRAYS = ["country", "distributor", "producers", "director", "editors", "writers", "composers"]
RAW_ARRAYS = {"starring": "Starring", "cinematography": "Cinematography", "based_on": "Based on"}
ARRAY_ORDER = ["country", "distributor", "producers", "director", "starring", "cinematography",
               "editors", "writers", "composers", "based_on"]

CLEAN_WIKI_COLUMNS = ["pos", "imdb_id", "url", "imdb_link", "title", "box_office", "budget",
                      "release_date", "running_time", "language"] + ARRAY_ORDER



def film_condition(rec: Column | None = None) -> Column:
    """A director key, a title link key and no episode-count key (presence only)."""
    rec = F.col("rec") if rec is None else rec
    return ((F.map_contains_key(rec, F.lit(DIRECTOR_KEYS[0])) |
             F.map_contains_key(rec, F.lit(DIRECTOR_KEYS[1]))) &
            F.map_contains_key(rec, F.lit(LINK_KEY)) &
            ~F.map_contains_key(rec, F.lit(SERIES_KEY)))


def filter_film_records(parsed: DataFrame) -> DataFrame:
    """Film pages: a director key and the link key present, no episode count."""
    return keep_rows(parsed, film_condition())


def merged(target: str) -> tuple[Column, Column]:
    """(text, kind) of a merged field: the highest-ranked source key present."""
    sources = ALIASES[target][1]
    key = first_present_key("rec", sources)
    return F.col("rec")[key], F.col("kinds")[key]


def raw(key: str) -> tuple[Column, Column]:
    """(text, kind) of one key as it appears in the record."""
    return F.col("rec").getItem(key), F.col("kinds").getItem(key)


def merge_alias_keys(parsed: DataFrame) -> DataFrame:
    """``pos`` and the ten merged fields as text."""
    return parsed.select("pos", *[first_present("rec", ALIASES[t][1]).alias(t) for t in ALIASES])


def alias_conflicts(parsed: DataFrame) -> DataFrame:
    """Records where two or more source keys compete for one merged field:
    ``pos, target, keys`` (present keys, highest precedence first)."""
    items = F.array(*[F.struct(F.lit(t).alias("target"), present_keys("rec", ALIASES[t][1]).alias("keys"))
                      for t in ALIASES])
    clashing = F.filter(items, lambda x: F.size(x["keys"]) >= 2)
    return (parsed.select("pos", F.explode(clashing).alias("c"))
            .select("pos", F.col("c.target").alias("target"), F.col("c.keys").alias("keys")))


def collect_alt_titles(parsed: DataFrame) -> DataFrame:
    """``pos, alt_titles`` for records holding any alternate-title key."""
    alt = collect_into_map(F.col("rec"), ALT_TITLE_KEYS)
    return parsed.select("pos", alt.alias("alt_titles")).where(F.col("alt_titles").isNotNull())


def title_id_of(rec: Column | None = None, kinds: Column | None = None) -> Column:
    """The title id in the link value when that value is a string, else null."""
    rec = F.col("rec") if rec is None else rec
    kinds = F.col("kinds") if kinds is None else kinds
    return T.title_id(R.string_only(rec.getItem(LINK_KEY), kinds.getItem(LINK_KEY)))


def extract_imdb_ids(parsed: DataFrame) -> DataFrame:
    """``pos, imdb_id`` for every parsed record."""
    return parsed.select("pos", title_id_of().alias("imdb_id"))


def dedup_wiki_records(parsed: DataFrame) -> DataFrame:
    """First film record per title id by position: ``pos, imdb_id``.

    Null ids form one group.  ``min(pos)`` per id is combined map-side, so a
    page scraped many times costs one partial row per task.
    """
    films = filter_film_records(parsed).select("pos", title_id_of().alias("imdb_id"))
    return films.groupBy("imdb_id").agg(F.min("pos").alias("pos")).select("pos", "imdb_id")


# Typed parses of the free-text fields, from (text, kind) pairs.

def box_office_value(text: Column, kind: Column) -> Column:
    """Dollars from a string or list of strings; other values give null."""
    return T.parse_money(R.list_to_text(text, kind))


def budget_value(text: Column, kind: Column) -> Column:
    """Dollars as for box office, after collapsing ranges and citation marks."""
    return T.parse_budget_text(R.list_to_text(text, kind))


def release_date_value(text: Column, kind: Column) -> Column:
    """The leftmost date in one of the four accepted forms, or null."""
    return T.parse_release_date(R.list_to_text(text, kind))


def running_time_value(text: Column, kind: Column) -> Column:
    """Minutes; a present value of another type than string or list is 0."""
    parsed = T.parse_running_time(R.list_to_text(text, kind))
    return (F.when(kind.isin("string", "array"), parsed)
            .when(kind.isNotNull() & (kind != "null"), F.lit(0.0)))


def parse_field(parsed: DataFrame, name: str) -> DataFrame:
    """``pos`` and one parsed field for every record."""
    if name == "box_office":
        value = box_office_value(*raw("Box office"))
    elif name == "budget":
        value = budget_value(*raw("Budget"))
    elif name == "release_date":
        value = release_date_value(*merged("release_date"))
    elif name == "running_time":
        value = running_time_value(*merged("running_time"))
    else:
        raise ValueError(name)
    return parsed.select("pos", value.alias(name))


# Fields of the cleaned table, carried through the dedup as source text and
# JSON type, and parsed afterwards.
def _field_sources() -> dict[str, tuple[Column, Column]]:
    fields = {"url": raw("url"), "imdb_link": raw(LINK_KEY), "title": raw("title"),
              "box_office": raw("Box office"), "budget": raw("Budget"),
              "release_date": merged("release_date"), "running_time": merged("running_time"),
              "language": raw("Language")}
    for name in MERGED_ARRAYS:
        fields[name] = merged(name)
    for name, key in RAW_ARRAYS.items():
        fields[name] = raw(key)
    return fields


def kept_film_records(parsed: DataFrame, **columns: Column) -> DataFrame:
    """The film records that survive the dedup: ``pos, imdb_id`` and the named
    ``columns``, computed from the record's ``rec`` and ``kinds`` before the
    dedup so that whole records are never shuffled."""
    films = filter_film_records(parsed).select("pos", title_id_of().alias("imdb_id"),
                                               *[c.alias(name) for name, c in columns.items()])
    return dedup_first(films, ["imdb_id"], "pos")


def kept_film_fields(parsed: DataFrame) -> DataFrame:
    """The kept film records with every field of the cleaned table still
    unparsed (see ``unparsed``); only the fields used are shuffled."""
    return kept_film_records(parsed, **{name: F.struct(text.alias("text"), kind.alias("kind"))
                                        for name, (text, kind) in _field_sources().items()})


def unparsed(name: str) -> tuple[Column, Column]:
    """(text, kind) of a field of ``kept_film_fields``."""
    return F.col(name)["text"], F.col(name)["kind"]


def _typed(fields: DataFrame) -> DataFrame:
    out = [F.col("pos"), F.col("imdb_id")]
    out += [R.string_only(*unparsed(n)).alias(n) for n in ("url", "imdb_link", "title")]
    out += [box_office_value(*unparsed("box_office")).alias("box_office"),
            budget_value(*unparsed("budget")).alias("budget"),
            release_date_value(*unparsed("release_date")).alias("release_date"),
            running_time_value(*unparsed("running_time")).alias("running_time"),
            R.json_text(*unparsed("language")).alias("language")]
    out += [R.as_string_array(*unparsed(n)).alias(n) for n in ARRAY_ORDER]
    return fields.select(*out)


def clean_wiki_records(parsed: DataFrame) -> DataFrame:
    """One typed row per title id (at most one with a null id).

    Only the needed fields, as short texts, travel through the dedup shuffle;
    the parsing runs after it, once per kept film.
    """
    return _typed(kept_film_fields(parsed))


def clean_wiki(raw_records: DataFrame) -> DataFrame:
    """Raw ``(pos, record)`` texts to the cleaned film table."""
    return clean_wiki_records(parse_records(raw_records))


def resolved_fields() -> Column:
    """A record's fields after alias resolution, as an array of
    ``(field, non_null)``.

    Source keys of a merged field are replaced by the field's key when any is
    present, alternate titles by one ``alt_titles`` field, and ``imdb_id`` is
    added to every record.
    """
    consumed = [k for _, srcs in ALIASES.values() for k in srcs] + ALT_TITLE_KEYS + ["alt_titles", "imdb_id"]
    consumed_arr = F.array(*[F.lit(k) for k in dict.fromkeys(consumed)])
    rest = F.transform(
        F.map_entries(F.map_filter(F.col("rec"), lambda k, v: ~F.array_contains(consumed_arr, k))),
        lambda e: F.struct(e["key"].alias("field"), e["value"].isNotNull().alias("non_null")))
    winners = [(key, first_present_key("rec", srcs)) for key, srcs in ALIASES.values()]
    targets = F.array(*[
        F.struct(F.lit(key).alias("field"), F.col("rec")[winner].isNotNull().alias("non_null"),
                 winner.isNotNull().alias("present"))
        for key, winner in winners])
    present_targets = F.transform(F.filter(targets, lambda x: x["present"]),
                                  lambda x: F.struct(x["field"].alias("field"), x["non_null"].alias("non_null")))
    alt = collect_into_map(F.col("rec"), ALT_TITLE_KEYS)
    extra = F.array(
        F.struct(F.lit("alt_titles").alias("field"), F.lit(True).alias("non_null")),
        F.struct(F.lit("imdb_id").alias("field"), title_id_of().isNotNull().alias("non_null")))
    alt_part = F.when(alt.isNotNull(), F.slice(extra, 1, 1)).otherwise(F.array().cast(
        "array<struct<field:string,non_null:boolean>>"))
    return F.concat(rest, present_targets, alt_part, F.slice(extra, 2, 1))


def titled_films(parsed: DataFrame) -> DataFrame:
    """``pos, imdb_id, title, year`` of the records with a director and without
    an episode count; a title link is not needed.

    The title must be a string, the year a whole number or four digits.
    """
    rec = F.col("rec")
    film = ((F.map_contains_key(rec, F.lit(DIRECTOR_KEYS[0])) | F.map_contains_key(rec, F.lit(DIRECTOR_KEYS[1]))) &
            ~F.map_contains_key(rec, F.lit(SERIES_KEY)))
    year, kind = raw("year")
    whole = (((kind == "number") & year.rlike(r"^-?[0-9]{1,9}\z")) |
             ((kind == "string") & year.rlike(r"^[0-9]{4}\z")))
    return keep_rows(parsed, film).select("pos", title_id_of().alias("imdb_id"),
                                          R.string_only(*raw("title")).alias("title"),
                                          F.when(whole, year.try_cast("int")).alias("year"))
