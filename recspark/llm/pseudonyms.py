"""Format-preserving pseudonyms for personal data, in DataFrame functions alone.

Every value becomes a list of digits, each with its own base: the decimal digits of a card, the bytes of an IP
address, the day number of a date. A keyed Feistel network permutes all lists with the same bases, so a pseudonym
has the format of its value, different values keep different pseudonyms, and equal values share one in all
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import free_name

ROUNDS = 8
#: Mail allows 64 characters before the @.
EMAIL = r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)"
PHONE = r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
DATE = (r"(?<![\d.-])(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
        r"|(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)\d\d)(?!\d)")
PRIVATE = "|".join((EMAIL, DATE, ADDRESS, PHONE, CARD))
#: 1900-01-01 to 2099-12-31 are 73,049 days, which is 17 times 4,297.
FIRST_DAY, DAY_BASES = "1900-01-01", (17, 4297)
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"


def permuted(digits: Column, bases: Column, key: str, kind: str) -> Column:
    """The digits after a keyed Feistel network: in turn, one half moves by amounts that the other half decides."""
    half = F.ceil(F.size(digits) / 2).cast("int")

    def one_round(now: Column, number: Column) -> Column:
        left = number % 2 == 0
        other = F.when(left, F.slice(now, half + 1, F.size(now))).otherwise(F.slice(now, 1, half))
        seed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, F.array_join(other.cast("array<string>"), ",")), 256)

        def moved(digit: Column, at: Column, seed: Column) -> Column:
            amount = F.conv(F.substring(F.sha2(F.concat_ws("|", seed, at), 256), 1, 12), 16, 10).cast("long")
            base = F.get(bases, at)
            return F.when((at < half) == left, ((digit + amount % base) % base).cast("int")).otherwise(digit)

        # the list of one seed has it computed once for all digits
        return F.get(F.transform(F.array(seed), lambda one: F.transform(now, lambda d, at: moved(d, at, one))), F.lit(0))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, one_round)


def decimals(text: Column) -> Column:
    return F.transform(F.split(F.regexp_replace(text, r"\D", ""), ""), lambda c: c.cast("int"))


def refilled(text: Column, digits: Column) -> Column:
    """``text`` with its decimal digits replaced in turn."""
    gaps = F.split(text, r"\d", -1)
    return F.array_join(F.transform(gaps, lambda gap, at: F.concat(
        gap, F.coalesce(F.get(digits, at).cast("string"), F.lit("")))), "")


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a number; the last digit is the check digit."""
    return F.aggregate(F.transform(F.reverse(digits), lambda d, at: F.when(
        at % 2 == 1, F.floor(d * 2 / 10).cast("int") + d * 2 % 10).otherwise(d)), F.lit(0), lambda a, b: a + b)


def card(text: Column, key: str) -> Column:
    """A card number keeps its first digit and a valid check digit; numbers without one are no cards."""
    digits = decimals(text)
    inner = F.slice(digits, 2, F.size(digits) - 2)
    moved = F.concat(F.slice(digits, 1, 1), permuted(inner, F.transform(inner, lambda d: F.lit(10)), key, "card"))
    whole = F.transform(F.array(F.concat(moved, F.array(F.lit(0)))), lambda payload: F.concat(
        F.slice(payload, 1, F.size(payload) - 1), F.array((10 - check_sum(payload) % 10) % 10)))
    return F.when(check_sum(digits) % 10 == 0, refilled(text, F.get(whole, 0))).otherwise(text)


def phone(text: Column, key: str) -> Column:
    """A phone number keeps the first digits of its area and its exchange, which decide whether it is valid."""
    digits = decimals(text)
    bases = F.transform(digits, lambda d, at: F.when(at.isin(0, 3), 1).otherwise(10))
    free = permuted(F.transform(digits, lambda d, at: F.when(at.isin(0, 3), 0).otherwise(d)), bases, key, "phone")
    whole = F.zip_with(digits, F.transform(free, lambda d, at: F.struct(d.alias("d"), at.alias("at"))),
                       lambda old, new: F.when(new["at"].isin(0, 3), old).otherwise(new["d"]))
    return refilled(text, whole)


def address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    return F.array_join(permuted(parts, F.array(*[F.lit(256)] * 4), key, "address").cast("array<string>"), ".")


def date(text: Column, key: str) -> Column:
    """A date becomes another date from 1900 to 2099 in the same notation; days that no month has are no dates."""
    iso = F.substring(text, 5, 1) == "-"
    year, month, day = (F.when(iso, F.substring(text, *a)).otherwise(F.substring(text, *b)).cast("int") for a, b in (
        ((1, 4), (7, 4)), ((6, 2), (4, 2)), ((9, 2), (1, 2))))
    first = F.make_date(year, month, F.lit(1))
    number = F.datediff(F.date_add(first, day - 1), F.lit(FIRST_DAY).cast("date"))
    low = DAY_BASES[1]
    moved = permuted(F.array(F.floor(number / low).cast("int"), number % low), F.array(*map(F.lit, DAY_BASES)), key,
                     "date")
    new = F.transform(F.array(moved), lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"),
                                                           F.get(m, 0) * low + F.get(m, 1)))[0]
    return F.when(day <= F.dayofmonth(F.last_day(first)), F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(
        F.date_format(new, "dd.MM.yyyy"))).otherwise(text)


def email(text: Column, key: str) -> Column:
    """A mail address keeps its domain and the marks in its local part; letters count as lower case."""
    local = F.split(F.lower(F.substring_index(text, "@", 1)), "")
    places = F.transform(local, lambda c: F.instr(F.lit(LETTERS), c) - 1)
    bases = F.transform(places, lambda p: F.when(p < 0, 1).otherwise(len(LETTERS)))
    moved = permuted(F.transform(places, lambda p: F.greatest(p, F.lit(0))), bases, key, "email")
    shown = F.zip_with(local, moved, lambda c, d: F.when(F.instr(F.lit(LETTERS), c) == 0, c).otherwise(
        F.substring(F.lit(LETTERS), d + 1, F.lit(1))))
    return F.concat(F.array_join(shown, ""), F.lit("@"), F.substring_index(text, "@", -1))


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``; a match that fails its validation stays."""
    whole = lambda pattern: text.rlike(f"^(?:{pattern})$")
    return (F.when(F.instr(text, "@") > 0, email(text, key)).when(whole(DATE), date(text, key))
            .when(whole(ADDRESS), address(text, key)).when(whole(PHONE), phone(text, key)).otherwise(card(text, key)))


def pseudonymized(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_private") -> DataFrame:
    """``docs`` with personal data replaced in every whole text, and their number in the column ``count_col``.

    Mail and IP addresses, phone and card numbers and dates get pseudonyms as above; card numbers must have a
    valid check digit, dates must exist. Whoever knows ``key`` can undo them. A null text stays null with no
    finds, repeated rows are treated alike, and all other columns stay but for an earlier ``count_col``.
    """
    text = F.col(f"`{text_col}`")
    found = F.when(text.rlike(PRIVATE), F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)))
    # one pass finds the values; only texts that hold any are taken apart
    name = free_name(docs, "found")
    pairs = F.transform(name, lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))
    marked = docs.withColumn(name, found).withColumn(name, F.when(F.col(name).isNotNull(), pairs))
    gaps = F.split(text, PRIVATE, -1)
    joined = F.array_join(F.transform(gaps, lambda gap, at: F.concat(
        gap, F.coalesce(F.get(name, at)["new"], F.lit("")))), "")
    changed = F.coalesce(F.size(F.filter(name, lambda f: f["old"] != f["new"])), F.lit(0)).cast("long")
    return marked.select(*[
        F.when(F.col(name).isNotNull(), joined).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns if c != count_col], changed.alias(count_col))
