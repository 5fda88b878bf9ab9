"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is permuted within its own format by a keyed Feistel network: its
digits (or letters) are split into two halves, and in turn each half is
shifted, place by place, by a keyed hash of the other. That is a permutation,
so different values stay different, and equal values get equal pseudonyms in
every document. Punctuation stays where it was. Formats with rules of their
own keep them: card numbers and account numbers get new check digits, dates
stay valid dates, and each part of a network address stays below 256.

Everything is built from column expressions. A text is cut at the matches of
one pattern, each match is replaced, and the parts are joined again; texts
without a match are passed on untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.sources.files import read_table

ROUNDS = 4
# Days from 1900-01-01 to 2099-12-31: 17 x 4297, so a day is a pair of such numbers.
FIRST_DAY, DAY_PLACES = "1900-01-01", (17, 4297)

# How many places an account number has, by country.
ACCOUNT_PLACES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _accounts() -> str:
    each = [rf"(?:{'|'.join(c.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_PLACES.items()]
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(each)})"


# Groups of four digits. A card number is four of them, and other numbers may stand right before or after it.
FOURS = "[0-9]{4}(?:[ -][0-9]{4}){3,}"

# Kinds of values in order of preference where they overlap. None starts or ends inside a word.
# Addresses and undivided card numbers don't start inside a longer number with points, such as a decimal fraction.
KINDS = {
    "email": r"(?<![._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "address": r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    "account": _accounts(),
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card": rf"(?<![0-9]\.)[0-9]{{13,19}}|{FOURS}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}",
}
ALONE = r"(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])"
VALUE = ALONE.format("|".join(KINDS.values()))
PLACE = "[A-Za-z0-9]"


def _join(gaps: Column, items: Column) -> Column:
    """The gaps between items with the items put back in between."""
    pairs = F.zip_with(items, F.slice(gaps, F.lit(2), F.size(gaps)), lambda item, gap: F.concat(item, gap))
    return F.concat(gaps[0], F.array_join(pairs, ""))


def permute(values: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of all arrays whose i-th value lies below the i-th of ``sizes``."""
    half = F.ceil(F.size(values) / 2).cast("int")
    most = F.size(values)
    start = F.struct(
        F.slice(values, F.lit(1), half).alias("a"),
        F.slice(sizes, F.lit(1), half).alias("a_sizes"),
        F.slice(values, half + 1, most).alias("b"),
        F.slice(sizes, half + 1, most).alias("b_sizes"),
    )

    def turn(s: Column, number: Column) -> Column:
        stream = F.sha2(F.concat_ws(",", F.lit(key), number, s["b"].cast("array<string>")), 256)
        shift = lambda i: F.conv(F.substr(stream, F.pmod(i * 6, F.lit(60)) + 1, F.lit(6)), 16, 10).cast("long")
        moved = F.transform(s["a"], lambda v, i: F.pmod(v + shift(i), F.get(s["a_sizes"], i)).cast("int"))
        return F.struct(s["b"].alias("a"), s["b_sizes"].alias("a_sizes"), moved.alias("b"), s["a_sizes"].alias("b_sizes"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _permute_places(value: Column, key: str) -> Column:
    """``value`` with its digits, small and capital letters permuted, each within its kind."""
    letters = F.regexp_extract_all(value, F.lit(f"({PLACE})"), 1)
    first = lambda c: F.when(c < "A", 48).when(c < "a", 65).otherwise(97)
    numbers = F.transform(letters, lambda c: F.ascii(c) - first(c))
    sizes = F.transform(letters, lambda c: F.when(c < "A", 10).otherwise(26))
    moved = F.zip_with(letters, permute(numbers, sizes, key), lambda c, n: F.char(first(c) + n))
    return _join(F.split(value, PLACE, -1), moved)


def _luhn(digits: Column) -> Column:
    """The digit sum that is a multiple of ten for valid card numbers."""

    def part(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when(F.pmod(F.length(digits) - i, F.lit(2)) == 0, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.regexp_extract_all(digits, F.lit("([0-9])"), 1), part), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    plain = lambda v: F.regexp_replace(v, "[ -]", "")
    body = _permute_places(F.substr(value, F.lit(1), F.length(value) - 1), f"{key}/card")
    return F.when(
        _luhn(plain(value)) % 10 == 0, F.concat(body, F.pmod(-_luhn(F.concat(plain(body), F.lit("0"))), F.lit(10)).cast("string"))
    ).otherwise(value)


def _cards_in_fours(value: Column, key: str) -> Column:
    """Groups of four digits with every four that form a valid card number replaced, the first ones first."""
    fours = F.regexp_extract_all(value, F.lit("([ -]?[0-9]{4})"), 1)
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(s: Column, four: Column) -> Column:
        found = F.concat(s["open"], four)
        digits = F.regexp_replace(found, "[ -]", "")
        full = F.length(digits) == 16
        first = F.regexp_extract(found, "^[ -]?[0-9]{4}", 0)
        return (
            F.when(full & (_luhn(digits) % 10 == 0), F.struct(F.concat(s["done"], _card(found, key)).alias("done"), F.lit("").alias("open")))
            .when(full, F.struct(F.concat(s["done"], first).alias("done"), F.substr(found, F.length(first) + 1).alias("open")))
            .otherwise(F.struct(s["done"].alias("done"), found.alias("open")))
        )

    return F.aggregate(fours, start, add, lambda s: F.concat(s["done"], s["open"]))


def _replace_each(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    return _join(F.split(text, pattern, -1), F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), 1), new))


def _remainder(account: Column) -> Column:
    """The account number without spaces, its first four places at the end, letters as numbers from 10, modulo 97."""
    plain = F.regexp_replace(account, " ", "")
    places = F.regexp_extract_all(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), F.lit("(.)"), 1)
    number = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(places, F.lit(0), lambda r, c: (r * F.when(c < "A", 10).otherwise(100) + number(c)) % 97)


def _account(value: Column, key: str) -> Column:
    country, body = F.substr(value, F.lit(1), F.lit(2)), _permute_places(F.substr(value, F.lit(5)), f"{key}/account")
    check = F.lpad((98 - _remainder(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
    # What only looks like an account number may hold a card number.
    cards = _replace_each(value, ALONE.format(FOURS), lambda v: _cards_in_fours(v, key))
    return F.when(_remainder(value) == 1, F.concat(country, check, body)).otherwise(cards)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    moved = permute(parts, F.transform(parts, lambda _: F.lit(256)), f"{key}/address")
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(moved.cast("array<string>"), ".")).otherwise(value)


def _date(value: Column, key: str) -> Column:
    def moved(layout: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)), F.lit(FIRST_DAY).cast("date"))
        places = permute(F.array(F.floor(day / DAY_PLACES[1]).cast("int"), day % DAY_PLACES[1]), F.array(*map(F.lit, DAY_PLACES)), f"{key}/date")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), places[0] * DAY_PLACES[1] + places[1])
        return F.when(day.between(0, DAY_PLACES[0] * DAY_PLACES[1] - 1), F.date_format(new, layout))

    short = F.when(F.substr(value, F.lit(3), F.lit(1)) == "/", F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy")))
    return F.coalesce(F.when(value.contains("-"), moved("yyyy-MM-dd")).otherwise(F.coalesce(short, moved("dd.MM.yyyy"))), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value of any kind in ``KINDS``; values that break their format's rules are returned as they are."""
    at = F.instr(value, "@")
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    email = F.concat(_permute_places(F.substr(value, F.lit(1), at - 1), f"{key}/email"), F.substr(value, at))
    number = F.concat(country, _permute_places(F.substr(value, F.length(country) + 1), f"{key}/number"))
    is_a = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    return (
        F.when(at > 0, email)
        .when(is_a("address"), _address(value, key))
        .when(is_a("date"), _date(value, key))
        .when(is_a("account"), _account(value, key))
        .when(value.rlike(f"^(?:{FOURS})$"), _cards_in_fours(value, key))
        .when(is_a("card"), _card(value, key))
        .otherwise(number)
    )


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``text_column`` replaced by its pseudonym under ``key``.

    A text without such values stays as it is, null and empty ones included.
    All other columns and repeated rows are kept.
    """
    text = F.col(text_column)
    if not key:
        raise ValueError("pseudonyms need a secret key")
    replaced = F.when(text.rlike("[0-9][0-9 ().-]*[0-9]|@"), _replace_each(text, VALUE, lambda v: pseudonym(v, key))).otherwise(text)
    return docs.withColumn(text_column, replaced)


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with personal values replaced.

    The secret key is ``key`` or else the setting ``spark.drivewatch.pseudonymKey``;
    without either this is an error, since a known key would undo the pseudonyms.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key or spark.conf.get("spark.drivewatch.pseudonymKey", ""))
