"""Replace personal numbers and dates by pseudonyms of the same format.

Each value is checked first (card numbers by their check digit, social security numbers by the
numbering rules, network addresses by the range of their parts, dates by the calendar). A valid one is turned into an index among all valid
values of its format, the index is permuted by a keyed Feistel network, and the result is written
with the separators of the original. The permutation is one-to-one and depends on the key and the bare value
alone, so a value has the same pseudonym in every document and every spelling, and different values
never share one. All steps are Spark expressions.

A date such as 03/04/1987 is read with the month first, and with the day first if dots stand between; the other
order applies where that gives no month. The pseudonym is written in the order that was read.

The network alternates between two moduli whose product is the number of valid values, so its
results need no second try to stay inside the format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# What may stand between two digits of a number with a country code; (0) is a prefix for calls inside the country.
_BETWEEN = r"(?: ?\(0\) ?| ?\(|\) ?|[ ./-])?"
_COUNTRY = r"(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-689]\d\d)"
# Countries whose numbers have one length, so that a number that follows isn't taken for a part of them.
_LENGTHS = {8: "4[57]|65", 9: "27|3[134]|4[18]|61|66", 10: "7|20|44|52|57|63|9[0128]", 11: "86"}
# Candidates, by kind. No digit may touch them on either side, nor a hyphen with a digit behind it.
PATTERNS = {
    "phone": (r"\+1(?:" + _BETWEEN + r"\d){10}|(?:1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|"
              + "".join(rf"\+(?:{codes})(?:{_BETWEEN}\d){{{n}}}(?!\d)|" for n, codes in _LENGTHS.items())
              + rf"\+{_COUNTRY}(?:{_BETWEEN}\d){{6,12}}"),
    "ssn": r"\d{3}-\d{2}-\d{4}|\d{3} \d{2} \d{4}",
    "date": r"(?:18|19|20|21)\d{2}-\d{2}-\d{2}|\d{1,2}-\d{1,2}-(?:18|19|20|21)\d{2}",
    # In groups of four, or of four, six and the rest. The first digits are those of card networks, which years don't have.
    "card": (r"\d{13,19}|" + "|".join(rf"(?:[3-6]\d|2[2-7])\d\d{s}(?:\d{{4}}{s}\d{{4}}{s}\d{{1,4}}(?:(?<={s}\d{{4}}){s}\d{{1,3}})?|\d{{6}}{s}\d{{4,5}})"
                                     for s in " -")),
    "address": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
}
# Dates with slashes or dots; a hyphen beside them joins two dates.
SPAN_DATE = "|".join(rf"(?<!\d{s})(?:(?:18|19|20|21)\d{{2}}{s}\d{{1,2}}{s}\d{{1,2}}|\d{{1,2}}{s}\d{{1,2}}{s}(?:18|19|20|21)\d{{2}})(?!{s}?\d)"
                     for s in ("/", r"\."))
ANY = r"(?=[\d(+])(?<!\d)(?:(?<!\d-)(?:" + "|".join(PATTERNS.values()) + r")(?!-?\d)|" + SPAN_DATE + ")"
# 400 years from 1800-01-01 have this many days, the product of the two moduli below.
FIRST_DAY, DAY_MODULI = "1800-01-01", (189, 773)


def permute(index: Column, low: Column, high: Column, key: str, kind: str) -> Column:
    """Permute ``index`` among the numbers below ``low * high``."""
    start = F.struct(_div(index, high).alias("l"), F.pmod(index, high).cast("long").alias("r"),
                     low.cast("long").alias("a"), high.cast("long").alias("b"))

    def step(s: Column, n: Column) -> Column:
        mixed = F.conv(F.substring(F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), s.a, n, s.r), 256), 1, 15), 16, 10)
        return F.struct(s.r.alias("l"), F.pmod(s.l + mixed.cast("long"), s.a).alias("r"), s.b.alias("a"), s.a.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s.l * s.b + s.r)


def _div(a: Column, b: Column) -> Column:
    """Whole division that stays exact for large numbers."""
    return F.call_function("div", a, b)


def check_digit(payload: Column) -> Column:
    """The digit that completes a card number (Luhn)."""
    n = F.char_length(payload)

    def add(total: Column, i: Column) -> Column:
        digit = payload.substr(n + 1 - i, F.lit(1)).cast("int")
        doubled = 2 * digit
        return total + F.when(i % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def _pad(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _rewrite(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``, and all that stands between them kept."""
    return F.array_join(F.zip_with(F.split(value, r"\d"), F.regexp_extract_all(digits, F.lit(r"\d"), F.lit(0)),
                                   lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _card(value: Column, key: str) -> Column:
    """A last group that only looks like a part of the number, such as a security code, stays."""
    digits = _digits(value)
    shorter = F.when((F.char_length(digits) > 16) & (digits != value),
                     F.concat(_card_digits(F.left(digits, F.lit(16)), key), F.substring(digits, 17, 3)))
    return _rewrite(value, F.coalesce(_card_digits(digits, key), shorter))


def _card_digits(value: Column, key: str) -> Column:
    """Keeps the first digit, which names the network, and the length."""
    n = F.char_length(value)
    inner = value.substr(F.lit(2), n - 2)
    half = F.floor((n - 2) / 2).cast("int")
    low = F.pow(F.lit(10), half).cast("long")
    high = F.pow(F.lit(10), n - 2 - half).cast("long")
    payload = F.concat(F.substring(value, 1, 1), _pad(permute(inner.cast("long"), low, high, key, "card"), n - 2))
    valid = F.right(value, F.lit(1)) == check_digit(value.substr(F.lit(1), n - 1))
    return F.when(valid, F.concat(payload, check_digit(payload)))


def _phone(value: Column, key: str) -> Column:
    """Area and exchange codes in use start with 2 to 9; such numbers are permuted among themselves, and so are the
    others, which are private numbers with a slip more often than not. The way the number is written stays."""
    whole = _digits(value)
    digits = F.right(whole, F.lit(10))
    area, exchange, line = (F.substring(digits, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    in_use = (area >= 200) & (exchange >= 200)
    # The 360,000 other pairs of codes: those with a low area code, then those with a low exchange code alone.
    codes = (F.when(in_use, (area - 200) * 800 + exchange - 200).when(area < 200, area * 1000 + exchange)
             .otherwise(200_000 + (area - 200) * 200 + exchange))
    modulus = F.when(in_use, F.lit(80_000)).otherwise(F.lit(60_000))
    new = permute(codes * 10_000 + line, modulus, modulus, key, "phone")

    def written(number: Column) -> Column:
        codes = _div(number, F.lit(10_000))
        rest = codes - 200_000
        pair = (F.when(in_use, (_div(codes, F.lit(800)) + 200) * 1000 + F.pmod(codes, F.lit(800)) + 200)
                .when(rest < 0, codes).otherwise((_div(rest, F.lit(200)) + 200) * 1000 + F.pmod(rest, F.lit(200))))
        return F.concat(_pad(pair, 6), _pad(F.pmod(number, F.lit(10_000)), 4))

    # A one-element transform computes the permutation once for all its uses.
    number = F.get(F.transform(F.array(new), written), F.lit(0))
    return _rewrite(value, F.concat(F.left(whole, F.char_length(whole) - 10), number))


def _foreign_phone(value: Column, key: str) -> Column:
    """Keeps the country code and the length, and whether the number after the code starts with 0."""
    marked = F.replace(value, F.lit("(0)"), F.lit("(o)"))
    digits = _digits(marked)
    code = F.regexp_extract(digits, "^" + _COUNTRY, 0)
    number = F.substr(digits, F.char_length(code) + 1)
    rest = F.char_length(number) - 1
    half = F.floor(rest / 2).cast("int")
    zero = F.startswith(number, F.lit("0"))
    first = F.when(zero, F.lit(0)).otherwise(F.pow(F.lit(10), rest)).cast("long")
    low = (F.when(zero, F.lit(1)).otherwise(F.lit(9)) * F.pow(F.lit(10), half)).cast("long")
    new = permute(number.cast("long") - first, low, F.pow(F.lit(10), rest - half).cast("long"), key, "phone+")
    # Numbers of different countries and lengths are permuted apart from each other.
    return F.replace(_rewrite(marked, F.concat(code, _pad(new + first, rest + 1))), F.lit("(o)"), F.lit("(0)"))


def _address(value: Column, key: str) -> Column:
    """Four numbers from 0 to 255, without leading zeros."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    new = permute(F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p), F.lit(1 << 16), F.lit(1 << 16), key, "address")
    written = F.get(F.transform(F.array(new), lambda n: F.concat_ws(".", *[
        F.shiftright(n, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)])), F.lit(0))
    return F.when(F.forall(parts, lambda p: p < 256) & ~value.rlike(r"(^|\.)0\d"), written)


def _ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001 are valid."""
    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    place = area - 1 - (area > 666).cast("int")
    new = permute((place * 99 + group - 1) * 9999 + serial - 1, F.lit(898 * 99), F.lit(9999), key, "ssn")
    rest = _div(new, F.lit(9999))
    place = _div(rest, F.lit(99)) + 1
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, _rewrite(value, F.concat(_pad(place + (place >= 666).cast("int"), 3), _pad(F.pmod(rest, F.lit(99)) + 1, 2),
                                           _pad(F.pmod(new, F.lit(9999)) + 1, 4))))


def _date(value: Column, key: str) -> Column:
    parts = F.split(value, "[-/.]")
    year_first = F.char_length(parts[0]) == 4
    one, two = (F.when(year_first, parts[i + 1]).otherwise(parts[i]) for i in (0, 1))
    day_first = ~year_first & F.when(F.contains(value, F.lit(".")), two.cast("int") <= 12).otherwise(one.cast("int") > 12)
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    month, day = F.when(day_first, two).otherwise(one), F.when(day_first, one).otherwise(two)
    read = F.try_to_timestamp(F.concat_ws("-", year, _pad(month, 2), _pad(day, 2)), F.lit("yyyy-MM-dd")).cast("date")
    new = permute(F.datediff(read, F.lit(FIRST_DAY).cast("date")).cast("long"), F.lit(DAY_MODULI[0]), F.lit(DAY_MODULI[1]), key, "date")

    def written(date: Column) -> Column:
        """In the order of the original, with zeros in front where it has two digits."""
        def part(old: Column, is_day: Column) -> Column:
            number = F.when(is_day, F.day(date)).otherwise(F.month(date))
            return F.when(F.char_length(old) == 2, _pad(number, 2)).otherwise(number.cast("string"))

        short = part(one, day_first), part(two, ~day_first)
        mark = F.regexp_extract(value, "[-/.]", 0)
        new_year = _pad(F.year(date), 4)
        return (F.when(year_first, F.concat(new_year, mark, short[0], mark, short[1]))
                .otherwise(F.concat(short[0], mark, short[1], mark, new_year)))

    dates = F.array(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")))
    return F.when(read.isNotNull(), F.get(F.transform(dates, written), F.lit(0)))


def pseudonym(value: Column, key: str) -> Column:
    """(kind, new value) of a candidate; null if it isn't valid."""
    foreign = value.rlike(r"^\+[^1]")
    kind = F.when(value.rlike(f"^(?:{SPAN_DATE})$"), "date")
    for name, pattern in PATTERNS.items():
        kind = kind.when(value.rlike(f"^(?:{pattern})$"), name)
    # A one-element transform finds the kind once for all its uses.
    return F.get(F.transform(F.array(kind), lambda k: _replaced(value, k, foreign, key)), F.lit(0))


def _replaced(value: Column, kind: Column, foreign: Column, key: str) -> Column:
    new = (F.when((kind == "phone") & foreign, _foreign_phone(value, key)).when(kind == "phone", _phone(value, key))
           .when(kind == "card", _card(value, key)).when(kind == "address", _address(value, key))
           .when(kind == "date", _date(value, key)).when(kind == "ssn", _ssn(value, key)))
    return F.get(F.transform(F.array(new), lambda n: F.when(n.isNotNull(), F.struct(kind.alias("kind"), n.alias("value")))), F.lit(0))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace ``text`` in every row of ``docs`` and add ``kinds``: the kinds of the values replaced, in order.

    Other columns stay as they are; a column named ``kinds`` is replaced. A null text stays null and has no
    kinds. Candidates that aren't valid, such as numbers with a wrong check digit, stay as they are.
    Repeated rows get equal results. Whoever has ``key`` can link pseudonyms back, so keep it secret.
    """
    columns = [c for c in docs.columns if c not in (text, "kinds")]
    # One-element explodes keep Spark from evaluating a costly column once per use.
    found = docs.select(*columns, text, F.explode(F.array(F.coalesce(
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.array().cast("array<string>")))).alias("_found"))
    changed = found.select(*columns, text, "_found", F.explode(F.array(
        F.transform("_found", lambda v: pseudonym(v, key)))).alias("_new"))
    written = F.zip_with("_found", "_new", lambda old, new: F.coalesce(new.value, old))
    pieces = F.zip_with(F.split(text, ANY), written, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return changed.select(*columns, F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col(text)).alias(text),
                          F.transform(F.filter("_new", lambda n: n.isNotNull()), lambda n: n.kind).alias("kinds"))
