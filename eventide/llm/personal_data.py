"""Pseudonyms for personal data that keep its format.

E-mail addresses, phone and card numbers, IP addresses and dates are found by
pattern and validated. A keyed Feistel network then permutes each number or date
within its own format: a valid card number becomes another valid card number,
a date another date. Equal values get equal pseudonyms in all documents, and
different ones stay different, so records remain linked without the originals.
That also holds for one date or phone number written in several ways. E-mail
addresses get a keyed digest as their name.

Dates are found in digits, with a year of four; phone numbers in international
form, and in the national forms of North America and of countries that dial a 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR, _MONTH, _DAY = r"(?:1[89]|2[01])\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
_DATE = "|".join(rf"{_YEAR}{sep}{_MONTH}{sep}{_DAY}|(?:{_DAY}{sep}{_MONTH}|{_MONTH}{sep}{_DAY}){sep}{_YEAR}"
                 for sep in ("-", "/", r"\."))
_DIGIT = r"(?:[ \u00a0./-]?\(?\d\)?)"
_PHONE = "|".join((
    # International; first the countries whose numbers all have one length.
    rf"(?:\+|00)(?:(?:1|7|44|91)(?: ?\(0\))?{_DIGIT}{{10}}|3[34](?: ?\(0\))?{_DIGIT}{{9}})",
    # Then those that end in a long group, so that no number after it is taken along.
    r"(?:\+|00)[1-9]\d{0,2}(?: ?\(0\))?(?:[ ./-]?\(?\d{1,5}\)?)?[ ./-]?\d{6,9}",
    rf"(?:\+|00)[1-9]{_DIGIT}{{6,14}}",
    r"(?:1[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[ .-])\d{4}",
    r"1?[2-9]\d{9}",
    r"0[1-9](?:[ .-]\d\d){4}",
    r"0[1-9]\d \d{3} \d\d \d\d",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,4}[ -]?\d{3,4}",
    r"0[1-9]\d{7,9}"))
KINDS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    # A time, a zone or the end of a period may follow.
    "date": rf"(?:{_DATE})(?:(?![\w-])|(?=[Tt]\d\d|Z\b|-(?:{_DATE})(?!\w)))",
    "phone": rf"(?:{_PHONE})(?![\w-])",
    "card": r"(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
}
#: No match starts inside a word or number, but one may follow the first day of a period.
PATTERN = r"(?:(?<![\w.%+-])|(?<=[./]\d{4}-))(?:" + "|".join(KINDS.values()) + ")"
#: What stays of a phone number: country code, trunk digit and the first digit after them.
PHONE_START = (r"^(?:(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})0?"
               r"|0|1(?=\d{10}$))?\d")
ROUNDS = 8
#: The months from 1800 to 2199, a whole Gregorian cycle, and their days after the 12th.
FIRST_DAY, MONTHS, LATE_DAYS = "1800-01-01", 4800, 9 * 9833


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def permute(x: Column, a: Column | int, b: Column | int, key: str) -> Column:
    """A keyed permutation of 0 <= x < a * b, by an alternating Feistel network.

    x is split as (left, right) with left < a and right < b. Each round adds a
    keyed digest of one half to the other, modulo that half's range.
    """
    a, b = (v if isinstance(v, Column) else F.lit(v) for v in (a, b))
    a, b = a.cast("long"), b.cast("long")

    def mixed(half: Column, i: Column, modulus: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), i, a, b, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % modulus

    def one_round(at: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, (at["l"] + mixed(at["r"], i, a)) % a).otherwise(at["l"]).alias("l"),
                        F.when(even, at["r"]).otherwise((at["r"] + mixed(at["l"], i, b)) % b).alias("r"))

    halves = F.struct(((x - x % b) / b).cast("long").alias("l"), (x % b).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, one_round,
                       lambda at: at["l"] * b + at["r"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, key: str) -> Column:
    """Another digit string of the same length (18 at most)."""
    n = F.length(digits)
    low = F.pow(F.lit(10), F.floor(n / 2)).cast("long")
    high = F.pow(F.lit(10), n - F.floor(n / 2)).cast("long")
    return F.lpad(permute(digits.cast("long"), high, low, key).cast("string"), n, "0")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    def put(at: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(at["out"], F.when(is_digit, F.substr(digits, at["next"], F.lit(1))).otherwise(char)).alias("out"),
            (at["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
                       put, lambda at: at["out"])


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; from the right, digits at positions of parity ``doubled`` count twice."""
    def weigh(char: Column, i: Column) -> Column:
        d = char.cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(i % 2 == doubled, twice).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, d: a + d)


def _card(value: Column, key: str) -> Column:
    """The first digit stays and the last is the check digit; invalid numbers stay."""
    def replaced(digits: Column) -> Column:
        inner = F.substr(digits, F.lit(2), F.length(digits) - 2)
        body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), _permuted_digits(inner, key + "card"))
        full = _let(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, _let(full, lambda f: _in_format(value, f))).otherwise(value)

    return _let(_digits(value), replaced)


def _phone(value: Column, key: str) -> Column:
    """The digits after ``PHONE_START`` change, so national and international forms stay linked."""
    def replaced(number: Column) -> Column:
        return _let(F.regexp_extract(number, PHONE_START, 0), lambda start: _let(
            F.concat(_digits(start), _permuted_digits(F.substr(number, F.length(start) + 1), key + "phone")),
            lambda new: _in_format(value, new)))

    return _let(F.regexp_replace(value, r"[^\d+]", ""), replaced)


def _ip(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, o: a * 256 + o.cast("long"))
    return _let(permute(number, 65536, 65536, key + "ip"), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]))


def _other_day(day: Column, key: str) -> Column:
    """Another day from 1800 to 2199, one up to the 12th for one up to the 12th.

    So a date that can be read with either part as the month gets one that
    can, and no two dates get the same text.
    """
    first = F.lit(FIRST_DAY).cast("date")
    month = (F.year(day) - 1800) * 12 + F.month(day) - 1

    def late_before(m: Column) -> Column:
        return F.datediff(F.add_months(first, m), first) - 12 * m

    def late_day(i: Column) -> Column:
        # The average length of a month gives i's month, or one beside it.
        return _let(F.floor(i * MONTHS / LATE_DAYS).cast("int"), lambda m: F.date_add(first, (i + 12 * (
            m + 1 + (late_before(m + 1) <= i).cast("int") - (late_before(m) > i).cast("int"))).cast("int")))

    early = _let(permute(month * 12 + F.day(day) - 1, 240, 240, key + "date"), lambda i: F.date_add(
        F.add_months(first, F.floor(i / 12).cast("int")), (i % 12).cast("int")))
    late = _let(permute(F.datediff(day, first) - 12 * (month + 1), 9, LATE_DAYS // 9, key + "date"), late_day)
    return F.when(F.day(day) <= 12, early).otherwise(late)


def _date(value: Column, key: str) -> Column:
    """Another day in the same format; days that no calendar has stay.

    Where both parts could be the month, it is the first one before a slash and
    the second one otherwise.
    """
    sep = F.regexp_extract(value, r"\D", 0)

    def replaced(part: Column) -> Column:
        year_first = F.length(part[0]) == 4
        day_first = (part[0].cast("int") > 12) | ((part[1].cast("int") <= 12) & (sep != "/"))
        written = (F.when(year_first, F.concat_ws("-", part))
                   .when(day_first, F.concat_ws("-", part[2], part[1], part[0]))
                   .otherwise(F.concat_ws("-", part[2], part[0], part[1])))
        new = _let(F.try_to_date(written, "y-M-d"), lambda day: _other_day(day, key))
        text = _let(new, lambda day: F.when(year_first, F.date_format(day, "yyyy-MM-dd"))
                    .when(day_first, F.date_format(day, "dd-MM-yyyy")).otherwise(F.date_format(day, "MM-dd-yyyy")))
        unpadded = F.when(value.rlike(r"\b\d\b"), F.regexp_replace(text, r"\b0", "")).otherwise(text)
        return F.replace(unpadded, F.lit("-"), sep)

    return F.coalesce(_let(F.split(value, r"\D"), replaced), value)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(key + "email|"), F.lower(value)), 256), 1, 16),
                    F.lit("@example.com"))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with the personal data in it replaced; null stays null.

    ``key`` keeps the pseudonyms secret: the same key gives the same ones.
    """
    def replaced(value: Column) -> Column:
        kind = lambda name: value.rlike(f"^(?:{KINDS[name]})$")
        return (F.when(F.contains(value, F.lit("@")), _email(value, key)).when(kind("ip"), _ip(value, key))
                .when(kind("date"), _date(value, key)).when(kind("phone"), _phone(value, key))
                .otherwise(_card(value, key)))

    pieces = F.arrays_zip(F.split(text, PATTERN, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("value"))
    changed = F.array_join(F.transform(pieces, lambda p: F.concat(
        p["gap"], F.when(p["value"].isNotNull(), replaced(p["value"])).otherwise(""))), "")
    return F.when(text.rlike(PATTERN), changed).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all else stays.

    Works row by row, so ids may be null or repeat and equal rows stay equal.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's whole text, with pseudonyms for personal data."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return pseudonymise(docs.withColumn("original", F.col("text")), "documents").select(
        "doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
