"""Pseudonyms for personal numbers, dates and addresses.

Every value found is replaced by another of the same format, by a keyed
permutation: a Feistel network splits the value in two halves and adds to
each half, digit by digit, numbers drawn from a keyed hash of the other.
Equal values get equal pseudonyms in every document, different values get
different ones, and only the key's holder can turn them back. All of it is
column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6

#: Days of 400 Gregorian years are 189 x 773, so a date of that span is a pair of numbers.
FIRST_DAY, SPAN_A, SPAN_B = "1800-01-01", 189, 773


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _draw(key: str, label: Column, other: Column, i: Column) -> Column:
    """A number below 2^28 that depends on the key, the round and the other half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), label, other, F.floor(i / 8).cast("string")), 256)
    return F.conv(F.substr(digest, (i % 8) * 8 + 1, F.lit(7)), 16, 10).cast("bigint")


def _add(half: Column, other: Column, label: Column, key: str, sign: int) -> Column:
    """Shift each digit and letter of ``half`` within its own alphabet."""

    def shift(c: Column, i: Column) -> Column:
        first = F.when(c.between("0", "9"), ord("0")).when(c.between("a", "z"), ord("a")).when(c.between("A", "Z"), ord("A"))
        size = F.when(c.between("0", "9"), 10).otherwise(26)
        moved = F.char(first + F.pmod(F.ascii(c) - first + sign * _draw(key, label, other, i), size))
        return F.coalesce(moved, c)

    return F.array_join(F.transform(F.split(half, ""), shift), "")


def permute(value: Column, key: str, kind: str, invert: bool = False) -> Column:
    """The value's pseudonym: ASCII digits and letters change, each within
    its alphabet, all else stays. ``invert`` undoes it. The result has the
    value's length, so halves keep their places."""
    order = range(ROUNDS - 1, -1, -1) if invert else range(ROUNDS)
    sign = -1 if invert else 1
    cut = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(F.substr(value, F.lit(1), cut).alias("l"), F.substr(value, cut + 1).alias("r"))

    def step(pair: Column, r: int) -> Column:
        label = F.lit(f"{kind}{r}")
        if r % 2:
            return bound(pair, lambda p: F.struct(p["l"].alias("l"), _add(p["r"], p["l"], label, key, sign).alias("r")))
        return bound(pair, lambda p: F.struct(_add(p["l"], p["r"], label, key, sign).alias("l"), p["r"].alias("r")))

    return bound(reduce(step, order, pair), lambda p: F.concat(p["l"], p["r"]))


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str, kind: str, invert: bool) -> Column:
    """Another pair (l, r) of numbers below ``sizes``."""
    sign = -1 if invert else 1
    pair = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))

    def step(pair: Column, r: int) -> Column:
        moved = lambda x, other, size: F.pmod(x + sign * _draw(key, F.lit(f"{kind}{r}"), other.cast("string"), F.lit(0)), F.lit(size))
        if r % 2:
            return bound(pair, lambda p: F.struct(p["l"].alias("l"), moved(p["r"], p["l"], sizes[1]).alias("r")))
        return bound(pair, lambda p: F.struct(moved(p["l"], p["r"], sizes[0]).alias("l"), p["r"].alias("r")))

    return reduce(step, range(ROUNDS - 1, -1, -1) if invert else range(ROUNDS), pair)


def permute_day(day: Column, key: str, invert: bool = False) -> Column:
    """Another date of the years 1800 to 2199; null for a null date."""
    offset = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    moved = permute_pair(F.floor(offset / SPAN_B), offset % SPAN_B, (SPAN_A, SPAN_B), key, "day", invert)
    return bound(moved, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * SPAN_B + p["r"]).cast("int")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    chars = F.split(value, "")
    filled = F.aggregate(
        chars,
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda acc, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(acc["text"], F.substr(digits, acc["next"], F.lit(1))).alias("text"), (acc["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(acc["text"], c).alias("text"), acc["next"].alias("next"))),
    )
    return filled["text"]


def _check_digit(body: Column) -> Column:
    """The digit that makes a card number pass its mod-10 check."""
    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int"))),
        F.lit(0),
        lambda a, x: a + x,
    )
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str, invert: bool) -> Column:
    """Card numbers that pass their check get another that does; others stay."""

    def swap(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        other = bound(permute(body, key, "card", invert), lambda b: F.concat(b, _check_digit(b)))
        return F.when(F.concat(body, _check_digit(body)) == digits, _refill(value, other)).otherwise(value)

    return bound(_digits(value), swap)


def _phone(value: Column, key: str, invert: bool) -> Column:
    """Telephone numbers of 8 to 15 digits; the country code before the first gap stays."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.when(F.length(_digits(value)).between(8, 15), F.concat(code, _refill(rest, permute(_digits(rest), key, "phone", invert)))).otherwise(value)


def _ip_address(value: Column, key: str, invert: bool) -> Column:
    """Addresses of four numbers up to 255, permuted as two 16-bit halves."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("bigint"))

    def swap(n: Column) -> Column:
        high, low = F.get(n, 0) * 256 + F.get(n, 1), F.get(n, 2) * 256 + F.get(n, 3)
        moved = permute_pair(high, low, (65536, 65536), key, "ip", invert)
        numbers = lambda p: F.concat_ws(".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)
        return F.when(F.array_max(n) <= 255, bound(moved, numbers)).otherwise(value)

    return bound(parts, swap)


def _email(value: Column, key: str, invert: bool) -> Column:
    """Mail addresses: the part before the @ changes, the host stays."""
    name = F.substring_index(value, "@", 1)
    return F.concat(permute(name, key, "email", invert), F.substr(value, F.length(name) + 1))


def _day(value: Column, key: str, invert: bool) -> Column:
    """Real dates written 2024-03-31, 2024/03/31, 31.03.2024 or 31/03/2024."""
    layout = (
        F.when(value.rlike(r"^\d{4}-"), "yyyy-MM-dd")
        .when(value.rlike(r"^\d{4}/"), "yyyy/MM/dd")
        .when(value.rlike(r"^\d\d\."), "dd.MM.yyyy")
        .otherwise("dd/MM/yyyy")
    )
    day = F.to_date(F.try_to_timestamp(value, layout))
    known = F.when(day.between("1800-01-01", "2199-12-31"), day)
    return F.coalesce(F.call_function("date_format", permute_day(known, key, invert), layout), value)


EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
CARD = r"(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})"
DATE = r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})"
IP_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{2,4}(?:[ .-]\d{2,4}){1,3}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|\+\d{1,3}[ .-]?\d{2,5}[ .-]?\d{4,9}"

#: All of them in one pass, none inside a longer word or number.
PERSONAL = rf"{EMAIL}|(?=[\d+(])(?<![\w@+.-])(?:(?:{CARD}|{DATE}|{IP_ADDRESS}|{PHONE})(?![\w@]|[./-]\d))"


def pseudonym(value: Column, key: str, invert: bool = False) -> Column:
    """The replacement of one value that ``PERSONAL`` found."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key, invert))
        .when(whole(DATE), _day(value, key, invert))
        .when(whole(IP_ADDRESS), _ip_address(value, key, invert))
        .when(whole(CARD), _card(value, key, invert))
        .otherwise(_phone(value, key, invert))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", invert: bool = False) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by pseudonyms; all
    other columns stay as they are.

    Replaced are mail addresses (the name), card numbers that pass their
    check digit, real dates, internet addresses and telephone numbers.
    Numbers that fail validation stay. A null text stays null and an empty
    one empty. With ``invert`` and the same key the original text returns.
    """
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    swapped = F.transform(found, lambda v: pseudonym(v, key, invert))
    woven = F.zip_with(F.split(text, PERSONAL, -1), swapped, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return docs.withColumn(text, F.when(F.col(text).rlike(PERSONAL), F.array_join(woven, "")).otherwise(F.col(text)))
