"""Free text to typed values: identifiers, money, dates and running times.

Patterns follow Python's regular-expression semantics, where ``\\s`` and ``\\d``
are Unicode-aware; Java needs the ``(?U)`` flag for that, so every pattern here
carries it.  Extraction is leftmost-first: at one position the alternatives are
tried in the order written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money forms: a scaled amount ("$12.5 million") and a digit-grouped amount
# ("$1,234,567") that is not itself followed by a scale word.
MONEY_SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"

# Everything from the first "$" through the last dash (hyphen, en or em dash)
# that is not followed by a lower-case letter: a range "$10–12 million".
DOLLAR_RANGE = r"\$.*[-—–](?![a-z])"
# Citation marks such as "[3]" and the white space after them.
CITATION = r"\[\d+\]\s*"

# Release-date forms, tried in this order at each position.
MONTH_NAMES = ("January|February|March|April|May|June|July|August|September|"
               "October|November|December")
DATE_FULL = rf"(?:{MONTH_NAMES})\s[123]\d,\s\d{{4}}"
DATE_NUMERIC = r"\d{4}.[01]\d.[123]\d"
DATE_MONTH_YEAR = rf"(?:{MONTH_NAMES})\s\d{{4}}"
DATE_YEAR = r"\d{4}"

# Running time: "1 hour 42 minutes" / "2 hours" (groups 1, 2) or "102 min" (group 3).
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# Title identifier inside a link.
TITLE_ID = r"tt\d{7}"

# Currency signs and the currencies they stand for.
CURRENCY_SIGNS = {"$": "USD", "US$": "USD", "HK$": "HKD", "A$": "AUD", "CA$": "CAD", "£": "GBP", "€": "EUR",
                  "¥": "JPY", "₹": "INR"}
ANY_SIGN = "|".join(sign.replace("$", r"\$") for sign in CURRENCY_SIGNS)

# First letter of a scale word -> its factor: million, billion, crore.
SCALES = {"m": 1e6, "b": 1e9, "c": 1e7}

UNICODE = "(?U)"
UNICODE_NOCASE = "(?iU)"


def extract_pattern(col: Column, pattern: str, group: int = 0,
                    ignore_case: bool = False) -> Column:
    """Leftmost match of ``pattern`` (or one of its groups); null when none."""
    flags = UNICODE_NOCASE if ignore_case else UNICODE
    if group == 0:
        return F.regexp_substr(col, F.lit(flags + pattern))
    found = F.regexp_extract(col, flags + pattern, group)
    return F.when(col.rlike(flags + pattern), found)


def matches(col: Column, pattern: str, ignore_case: bool = True) -> Column:
    """True when the pattern occurs anywhere in the text; null for null text."""
    flags = UNICODE_NOCASE if ignore_case else UNICODE
    return col.rlike(flags + pattern)


def collapse_ranges(col: Column) -> Column:
    """Reduce a dollar range to its upper end: "$10–12 million" -> "$12 million"."""
    return F.regexp_replace(col, F.lit(UNICODE + DOLLAR_RANGE), F.lit("\\$"))


def strip_citations(col: Column) -> Column:
    """Remove citation marks like "[3]" and the white space after them."""
    return F.regexp_replace(col, F.lit(UNICODE + CITATION), F.lit(""))


def parse_money(text: Column) -> Column:
    """Dollar amount of the leftmost scaled or grouped money form, else null.

    Scaled: the number times 10^6 (million) or 10^9 (billion).  Grouped: the
    text without "$", commas and white space read as a decimal; dots are kept,
    so "$1.234" is 1.234 and "$1.234.567" is null.
    """
    pattern = f"{UNICODE_NOCASE}({MONEY_SCALED})|({MONEY_GROUPED})"
    scaled = F.regexp_extract(text, pattern, 1)
    grouped = F.regexp_extract(text, pattern, 2)
    number = (F.regexp_extract(scaled, UNICODE + r"\d+\.?\d*", 0)).try_cast("double")
    factor = F.when(scaled.rlike("(?i)b"), F.lit(1e9)).otherwise(F.lit(1e6))
    plain = (F.regexp_replace(grouped, UNICODE + r"[$,\s]", "")).try_cast("double")
    return F.when(scaled != "", number * factor).when(grouped != "", plain)


def parse_budget_text(text: Column) -> Column:
    """Budget rule: collapse ranges, drop citation marks, then parse the money."""
    return parse_money(strip_citations(collapse_ranges(text)))


def parse_amount(text: Column) -> Column:
    """``(currency, amount)`` of the leftmost money form with any currency sign;
    the forms are those of ``parse_money``, with crore as a further scale word."""
    pattern = (rf"{UNICODE_NOCASE}({ANY_SIGN})\s*(?:(\d+\.?\d*)\s*([mb]illi?on|crore)|"
               r"(\d{1,3}(?:[,.]\d{3})+)(?!\s(?:[mb]illion|crore)))")
    sign, number, scale, grouped = (F.regexp_extract(text, pattern, g) for g in (1, 2, 3, 4))
    currencies = F.create_map(*[F.lit(x) for pair in CURRENCY_SIGNS.items() for x in pair])
    factors = F.create_map(*[F.lit(x) for pair in SCALES.items() for x in pair])
    scaled = number.try_cast("double") * F.try_element_at(factors, F.lower(F.substring(scale, 1, 1)))
    plain = F.replace(grouped, F.lit(","), F.lit("")).try_cast("double")
    return F.struct(F.try_element_at(currencies, F.upper(sign)).alias("currency"),
                    F.when(number != "", scaled).otherwise(plain).alias("amount"))


def parse_budget_amount(text: Column) -> Column:
    """``parse_amount`` after reducing a range to its first sign and upper end
    and dropping citation marks."""
    return parse_amount(strip_citations(
        F.regexp_replace(text, rf"{UNICODE}({ANY_SIGN}).*[-—–](?![a-z])", "$1")))


def parse_release_date(text: Column) -> Column:
    """Date of the leftmost date form in the text (case-sensitive).

    Full dates give that day, a month and year gives the month's first day and
    a bare year gives January 1.  Days 1-9 are not a full-date form, so
    "July 4, 1996" is 1996-01-01.  Dates that do not exist are null.
    """
    pattern = f"{UNICODE}{DATE_FULL}|{DATE_NUMERIC}|{DATE_MONTH_YEAR}|{DATE_YEAR}"
    token = F.regexp_substr(text, F.lit(pattern))
    spaced = F.regexp_replace(token, UNICODE + r"\s", " ")
    numeric = F.concat_ws("-", token.substr(1, 4), token.substr(6, 2), token.substr(9, 2))
    parsed = (F.when(token.rlike(f"{UNICODE}^{DATE_FULL}$"), F.try_to_date(spaced, "MMMM d, yyyy"))
              .when(token.rlike(f"{UNICODE}^{DATE_NUMERIC}$"), F.try_to_date(numeric, "yyyy-MM-dd"))
              .when(token.rlike(f"{UNICODE}^{DATE_MONTH_YEAR}$"), F.try_to_date(spaced, "MMMM yyyy"))
              .otherwise(F.try_to_date(token, "yyyy")))
    # Year 0 exists in the proleptic calendar but not as a calendar date.  The
    # test reads the token's year digits (first four for the numeric and bare
    # year forms, last four otherwise) rather than the parsed date, which
    # would evaluate the parse twice.
    year_digits = F.when(token.substr(1, 1).rlike("[0-9]"), token.substr(1, 4)).otherwise(
        F.substring(token, -4, 4))
    return F.when(year_digits != F.lit("0000"), parsed)


def parse_running_time(text: Column) -> Column:
    """Minutes from "1 hour 42 minutes", "2 hours" or "102 min" style text.

    Empty or unmatched groups count 0; the minutes form wins when non-zero.
    Text that does not match gives 0.
    """
    pattern = UNICODE + DURATION
    hours, minutes, only = (
        F.coalesce((F.nullif(F.regexp_extract(text, pattern, g), F.lit(""))).try_cast("double"),
                   F.lit(0.0))
        for g in (1, 2, 3))
    return F.when(text.isNotNull(), F.when(only != 0, only).otherwise(hours * 60 + minutes))


def title_id(link: Column) -> Column:
    """The first "tt" + seven digits in a link; eight digits are cut to seven."""
    return F.regexp_substr(link, F.lit(UNICODE + TITLE_ID))
