"""Personal data in texts, replaced by keyed pseudonyms of the same format, in plain column functions.

Card numbers, North American and international (``+``) phone numbers, social security numbers, IP addresses, dates and the local parts of mail
addresses are found by one pattern and validated. A valid value is permuted within its own format by
a Feistel network: the value is split into two halves, and in each round one half is shifted by a
keyed digest of the other. So equal values get equal pseudonyms in every document, different values
never collide, a card number still passes its check, and a date is still a date.

The key is part of the query plan. Keep plans and event logs as safe as the key itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DOTTED_DATE = r"(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\.?\d)"
SLASHED_DATE = r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
SECURITY_NUMBER = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<!\d)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ABROAD = r"(?<![\d+])\+\d(?:[ .()-]{0,2}\d){7,14}(?!\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
OTHERS = "|".join((MAIL, ADDRESS, DATE, DOTTED_DATE, SLASHED_DATE, SECURITY_NUMBER, PHONE, ABROAD))
# Where a card number can be, alone or next to other numbers.
NUMBERS = r"\d[\d -]{12,}+"
# The first digits of cards by their number of digits, the most usual first. Their groups have three digits or more.
CARD_KINDS = {16: "[456]|35|2[2-7]", 15: "3[47]", 14: "3[0689]", 19: "[46]", 18: "6", 17: "6", 13: "4"}
KNOWN_CARDS = [rf"(?<!\d)(?={first})(?=\d{{3}})(?=(\d(?:(?:[ -](?=\d{{3}}))?\d){{{n - 1}}})(?!\d))" for n, first in CARD_KINDS.items()]
# Every four years from 1901 to 2096 have 1,461 days, so days split into two exact halves.
FIRST_DAY, DAYS, BLOCK_DAYS = "1901-01-01", 71_589, 1_461


def _draw(key: str, turn: Column, half: Column) -> Column:
    """A keyed number below 2**60 for a round and the half it does not change."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size, right_size, key: str) -> Column:
    """A keyed permutation of the pairs (left, right) with left < left_size and right < right_size."""
    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (pair["l"] + _draw(key, i, pair["r"])) % left_size).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise((pair["r"] + _draw(key, i, pair["l"])) % right_size).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def _then(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _padded(number: Column, width) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its last digits replaced, in order, by ``digits``."""
    kept = F.length(_digits(form)) - F.length(digits)
    start = F.struct(F.lit("").alias("out"), (1 - kept).alias("at"))
    return F.aggregate(F.split(form, ""), start, lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
        F.concat(s["out"], F.when(s["at"] > 0, F.substring(digits, s["at"], F.lit(1))).otherwise(c)).alias("out"),
        (s["at"] + 1).alias("at"))).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
        lambda s: s["out"])


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string; valid card numbers have a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _valid_card(text: Column) -> Column:
    return check_sum(_digits(text)) % 10 == 0


def valid_cards(text: Column) -> Column:
    """The different valid card numbers in ``text``, as written there, also next to other numbers.

    A number of no known kind of card counts if it stands alone and passes the check.
    """
    numbers = F.array_join(F.regexp_extract_all(text, F.lit(NUMBERS), F.lit(0)), "\n")
    known = _then(numbers, lambda n: F.filter(F.array_distinct(F.concat(
        *(F.regexp_extract_all(n, F.lit(kind), F.lit(1)) for kind in KNOWN_CARDS))), _valid_card))
    alone = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(f"{OTHERS}|({CARD})"), F.lit(1))),
                     lambda c: (c != "") & _valid_card(c))
    return _then(known, lambda k: F.concat(k, F.filter(alone, lambda c: ~F.exists(k, lambda x: F.contains(c, x)))))


def _halves(digits: Column, key: str) -> Column:
    """A digit string of any length from 2 to 36, permuted among the strings of that length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permuted(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), size(left), size(right), key)
    return _then(pair, lambda p: F.concat(_padded(p["l"], left), _padded(p["r"], right)))


def _card(text: Column, key: str) -> Column:
    """The first digit, which tells the kind of card, stays, and the last one makes the sum right."""
    def renumbered(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), _halves(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
        return _then(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return _then(_digits(text), lambda d: F.when(_valid_card(d), _refilled(text, renumbered(d))).otherwise(text))


def _phone(text: Column, key: str) -> Column:
    return _refilled(text, _halves(F.right(_digits(text), F.lit(10)), key))


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    pair = lambda p: permuted(p[0] * 256 + p[1], p[2] * 256 + p[3], 65536, 65536, key)
    back = lambda x: F.concat_ws(".", *(F.floor(h / 256).cast("string") if top else (h % 256).cast("string")
                                        for h in (x["l"], x["r"]) for top in (True, False)))
    return _then(parts, lambda p: F.when(F.array_max(p) < 256, _then(pair(p), back)).otherwise(text))


def _security_number(text: Column, key: str) -> Column:
    """Areas are 1 to 899 without 666; groups and serials start at 1."""
    area, group, serial = (F.substring(text, at, n).cast("int") for at, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    pair = permuted(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key)
    back = lambda p: F.concat_ws("-", _padded(p["l"] + F.when(p["l"] > 664, 2).otherwise(1), 3),
                                 _padded(F.floor(p["r"] / 9999) + 1, 2), _padded(p["r"] % 9999 + 1, 4))
    return F.when(valid, _then(pair, back)).otherwise(text)


def _moved(day: Column, key: str) -> Column:
    """A date permuted among those from 1901 to 2096; any other among the days of its year."""
    start, year = F.lit(FIRST_DAY).cast("date"), F.trunc(day, "year")
    at = lambda first, pair, size: F.date_add(first, (pair["l"] * size + pair["r"]).cast("int"))
    since, of_year = F.datediff(day, start), F.datediff(day, year)
    leap = F.datediff(F.add_months(year, 12), year) == 366
    parts, size = F.when(leap, 6).otherwise(5), F.when(leap, 61).otherwise(73)
    return F.when((since >= 0) & (since < DAYS), _then(permuted(
        F.floor(since / BLOCK_DAYS), since % BLOCK_DAYS, DAYS // BLOCK_DAYS, BLOCK_DAYS, key), lambda p: at(start, p, BLOCK_DAYS))).otherwise(
        _then(permuted(F.floor(of_year / size), of_year % size, parts, size, key), lambda p: at(year, p, size)))


def _date(text: Column, form: str, key: str) -> Column:
    return _then(F.try_to_date(text, form), lambda day: F.coalesce(F.date_format(_moved(day, key), form), text))


def _slashed_date(text: Column, key: str) -> Column:
    """The month is first where it can be. A day above 12 in front stays above 12, so that it still is the day."""
    def late(day: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(60)), _moved(day, key), lambda d, _: F.when(F.day(d) > 12, d).otherwise(_moved(d, key)))

    day_first = _then(F.try_to_date(text, "dd/MM/yyyy"), lambda day: F.coalesce(F.date_format(late(day), "dd/MM/yyyy"), text))
    return F.when(F.substring(text, 1, 2) > "12", day_first).otherwise(_date(text, "MM/dd/yyyy", key))


def _abroad(text: Column, key: str) -> Column:
    """The first three digits, which hold the country's code, stay."""
    return _then(_digits(text), lambda d: _refilled(text, _halves(F.substring(d, F.lit(4), F.length(d) - 3), key)))


def _mail(text: Column, key: str) -> Column:
    """Letters of the lower-cased local part become letters, its digits digits; the domain stays."""
    def shifted(half: Column, other: Column, i: Column) -> Column:
        def one(c: Column, at: Column) -> Column:
            draw = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), at.cast("string"), other), 256), 1, 8), 16, 10).cast("long")
            letter = F.char(F.lit(97) + (F.ascii(c) - 97 + draw) % 26)
            digit = ((F.ascii(c) - 48 + draw) % 10).cast("string")
            return F.when(c.rlike("[a-z]"), letter).when(c.rlike("[0-9]"), digit).otherwise(c)
        return F.array_join(F.transform(F.split(half, ""), one), "")

    def turn(pair: Column, i: Column) -> Column:
        return F.struct(F.when(i % 2 == 0, shifted(pair["l"], pair["r"], i)).otherwise(pair["l"]).alias("l"),
                        F.when(i % 2 == 0, pair["r"]).otherwise(shifted(pair["r"], pair["l"], i)).alias("r"))

    local = F.lower(F.substring_index(text, "@", 1))
    cut = F.floor(F.length(local) / 2).cast("int")
    start = F.struct(F.substring(local, F.lit(1), cut).alias("l"), F.substring(local, cut + 1, F.length(local)).alias("r"))
    mixed = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda p: F.concat(p["l"], p["r"]))
    return F.concat(mixed, F.lit("@"), F.substring_index(text, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that is not valid in its format comes back as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), _mail(value, key)).when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, "yyyy-MM-dd", key)).when(whole(DOTTED_DATE), _date(value, "dd.MM.yyyy", key))
            .when(whole(SLASHED_DATE), _slashed_date(value, key)).when(whole(SECURITY_NUMBER), _security_number(value, key))
            .when(whole(PHONE), _phone(value, key)).when(F.startswith(value, F.lit("+")), _abroad(value, key)).otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``text`` with pseudonyms, and ``n_replaced``, the values replaced.

    Text around the values stays as it is, and so do invalid values (a number that fails its check, a
    day that no calendar has). A null text stays null with nothing replaced. Repeated rows each come
    back alike; other columns are ignored. Every document is treated by itself, without a shuffle.
    """
    text = F.col(text_col)
    # Only valid card numbers are part of the pattern, so no longer number hides them or a value beside them.
    cards = F.when(text.rlike(NUMBERS), valid_cards(text))
    found = docs.select(F.col(id_col), text.alias("whole"), cards.alias("cards")).withColumn("pattern", F.when(
        F.size("cards") > 0, F.concat(F.lit(OTHERS + r"|(?<!\d)(?=\d)(?:"), F.array_join("cards", "|"), F.lit(r")(?!\d)"))).otherwise(OTHERS))
    found = found.withColumn("values", F.when(
        F.col("whole").rlike(r"@|\d[ .-]?\d"), F.regexp_extract_all("whole", F.col("pattern"), F.lit(0))))
    swapped = found.withColumn("changed", F.transform("values", lambda v: pseudonym(v, key)))
    joined = F.array_join(F.zip_with(F.split("whole", F.col("pattern")), "changed", lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    new = F.filter(F.zip_with("values", "changed", lambda a, b: a != b), lambda differs: differs)
    some = F.coalesce(F.size("values"), F.lit(0)) > 0
    return swapped.select(id_col, F.when(some, joined).otherwise(F.col("whole")).alias("text"),
                          F.when(some, F.size(new)).otherwise(0).alias("n_replaced"))
