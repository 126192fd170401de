"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Found are card numbers with a valid check digit, phone numbers (``+44 20 7946 0958`` in any
spacing, ``(555) 123-4567``), social security numbers, IPv4 addresses, dates
(``1987-04-12``, ``12.04.1987``, ``12/04/1987``, day before month) and the local part of mail
addresses.  They are permuted within their own format by a keyed Feistel network: a valid card number becomes another valid card number,
a date another date.  The permutation is one-to-one and depends on the key and the value
alone, so equal values get equal pseudonyms in every document, however they are spaced.

Everything is built from Spark SQL functions: the texts never leave the JVM and are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.packed import free_name
from logtide.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Formats in the order in which they are tried at each place of a text.
FORMATS = {
    "mail": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    "day": r"(?<![\d.-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "dotted": r"(?<![\d.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:1[89]|2[01])\d\d(?!\.?\d)",
    "slashed": r"(?<![\d/])(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|1[0-2])/(?:1[89]|2[01])\d\d(?![\d/])",
    "national": r"\(\d{3}\) ?\d{3}[ -]\d{4}(?!\d)",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
}
#: International calling codes: one digit, two, or else three.
CALLING_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: A run of digits that may hold card numbers beside others; it ends where another format begins.
FORMATS["card"] = rf"(?<!\d)\d(?:(?![ -](?:{'|'.join(FORMATS.values())}))[ -]?\d){{12,}}+"
#: Lengths of card numbers, the most common first, each with the letter that marks it in a run.
CARD_DIGITS = {16: "a", 15: "b", 19: "c", 18: "d", 17: "e", 14: "f", 13: "g"}
ROUNDS = 10
#: Dates are permuted within the 400 years from here: 146,097 days, which is 189 times 773.
FIRST_DAY = "1800-01-01"


def _pad(key: str, kind: str, turn: Column, place: Column, other: Column, radix: Column) -> Column:
    """A keyed number below ``radix`` that depends on the round, the place and the other half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, place, F.array_join(other, ",")), 256)
    return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long") % radix


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def permuted(values: Column, radixes: Column, key: str, kind: str) -> Column:
    """A keyed one-to-one mapping of an array of numbers, each from 0 to its radix, onto such arrays.

    An unbalanced Feistel network: each round adds to one half of the array, place by
    place and modulo the radix, numbers drawn from the other half.  Then the halves swap roles.
    """
    def added(s: Column, turn: Column) -> Column:
        return F.transform(s["half"], lambda x, i: (
            x + _pad(key, kind, turn, i, s["other"], F.get(s["radix"], i))) % F.get(s["radix"], i))

    def network(x: Column) -> Column:
        cut, size = F.floor(F.size(x["v"]) / 2).cast("int"), F.size(x["v"])
        start = F.struct(F.slice(x["v"], 1, cut).alias("half"), F.slice(x["v"], cut + 1, size).alias("other"),
                         F.slice(x["r"], 1, cut).alias("radix"), F.slice(x["r"], cut + 1, size).alias("other_radix"))
        # An even number of rounds brings each half back to its own side.
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(
            s["other"].alias("half"), added(s, turn).alias("other"), s["other_radix"].alias("radix"),
            s["radix"].alias("other_radix")), lambda s: F.concat(s["half"], s["other"]))

    return _with(F.struct(values.alias("v"), radixes.alias("r")), network)


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _digits(text: Column) -> Column:
    return F.transform(_characters(F.regexp_replace(text, r"\D", "")), lambda c: c.cast("long"))


def _refilled(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("used"))
    return _with(digits, lambda d: F.aggregate(_characters(layout), start, lambda s, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(s["out"], F.get(d, s["used"]).cast("string")).alias("out"),
                                 (s["used"] + 1).alias("used")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["used"].alias("used"))))["out"])


def check_digit(digits: Column) -> Column:
    """The Luhn digit that makes a number of these leading digits valid."""
    back = F.reverse(digits)
    doubled = F.transform(back, lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return (10 - F.aggregate(doubled, F.lit(0).cast("long"), lambda a, d: a + d) % 10) % 10


def _ten(digits: Column) -> Column:
    return F.transform(digits, lambda d: F.lit(10).cast("long"))


def _card(m: Column, key: str) -> Column:
    def number(digits: Column) -> Column:
        body = F.slice(digits, 1, F.size(digits) - 1)
        return _refilled(m, _with(permuted(body, _ten(body), key, "card"), lambda x: F.concat(x, F.array(check_digit(x)))))

    return _with(_digits(m), number)


def _valid(digits: Column) -> Column:
    return F.element_at(digits, -1) == check_digit(F.slice(digits, 1, F.size(digits) - 1))


def _cards(run: Column, key: str) -> Column:
    """A run of digits with its card numbers replaced, as ``new``, and how many there are, as ``n``.

    A card number begins and ends with a group of digits and has a valid check digit.
    Each group that begins one is marked with a letter for its length.  One pattern then
    takes the marked numbers from left to right, but none in which one of a more common
    length begins: digits beside a card number pass the check with it one time in ten.
    """
    def marks(n: int, letter: str) -> Column:
        starts = F.regexp_extract_all(run, F.lit(rf"(?=(\d(?:[ -]?\d){{{n - 1}}}(?!\d))?)\d+"), F.lit(1))
        return F.transform(starts, lambda c: F.when((c != "") & _with(_digits(c), _valid), letter).otherwise(""))

    groups = F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0))
    marked = F.array_join(reduce(lambda a, b: F.zip_with(a, b, lambda x, y: F.concat(x, y)),
                                 [*(marks(n, letter) for n, letter in CARD_DIGITS.items()), groups]), "")
    card = "|".join(rf"{letter}[{letter}-g]*\d(?:[ -]?[{letter}-g]*\d){{{n - 1}}}" for n, letter in CARD_DIGITS.items())

    def replaced(text: Column) -> Column:
        new = F.transform(F.regexp_extract_all(text, F.lit(card), F.lit(0)), lambda c: _card(F.regexp_replace(c, "[a-g]", ""), key))
        between = F.transform(F.split(text, card, -1), lambda t: F.regexp_replace(t, "[a-g]", ""))
        return _with(new, lambda x: F.struct(
            F.array_join(F.zip_with(between, x, lambda t, c: F.concat(t, F.coalesce(c, F.lit("")))), "").alias("new"),
            F.size(x).alias("n")))

    return _with(marked, replaced)


def _phone(m: Column, key: str) -> Column:
    """The calling code stays; it is told from the digits alone, so spacing changes nothing."""
    code = F.length(F.regexp_extract(F.regexp_replace(m, r"\D", ""), CALLING_CODE, 0))
    country = F.when(code == 1, F.regexp_extract(m, r"^\D*\d", 0)).when(code == 2, F.regexp_extract(m, r"^(?:\D*\d){2}", 0)).otherwise(
        F.regexp_extract(m, r"^(?:\D*\d){3}", 0))
    return _with(country, lambda c: F.concat(c, _national(F.substring(m, F.length(c) + 1, F.length(m)), key)))


def _national(m: Column, key: str) -> Column:
    return _refilled(m, permuted(_digits(m), _ten(_digits(m)), key, "phone"))


def _address(m: Column, key: str) -> Column:
    octets = F.transform(F.split(m, r"\."), lambda x: x.cast("long"))
    return F.array_join(permuted(octets, F.transform(octets, lambda _: F.lit(256).cast("long")), key, "address"), ".")


def _day(m: Column, key: str, form: str = "yyyy-MM-dd") -> Column:
    day = F.datediff(F.try_to_date(m, form), F.lit(FIRST_DAY).cast("date")).cast("long")
    new = permuted(F.array(F.floor(day / 773), day % 773), F.array(F.lit(189).cast("long"), F.lit(773).cast("long")), key, "day")
    other = _with(new, lambda x: F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(x, 0) * 773 + F.get(x, 1)).cast("int")))
    return F.coalesce(F.date_format(other, form), m)


def _social(m: Column, key: str) -> Column:
    """Areas 1 to 899 but 666, groups 1 to 99, serials 1 to 9999."""
    area, group, serial = (F.get(F.split(m, "-"), i).cast("long") for i in range(3))
    new = permuted(F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1),
                   F.array(*(F.lit(n).cast("long") for n in (898, 99, 9999))), key, "social")
    return _with(new, lambda x: F.format_string(
        "%03d-%02d-%04d", F.get(x, 0) + F.when(F.get(x, 0) >= 665, 2).otherwise(1), F.get(x, 1) + 1, F.get(x, 2) + 1))


def _mail(m: Column, key: str) -> Column:
    """Letters become letters and digits digits; the domain and all signs stay."""
    def letters(codes: Column) -> Column:
        base = F.transform(codes, lambda c: F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(
            c.between(97, 122), 97).otherwise(c))
        radix = F.transform(base, lambda b: F.when(b == 48, 10).when(b.isin(65, 97), 26).otherwise(1).cast("long"))
        new = permuted(F.zip_with(codes, base, lambda c, b: c - b), radix, key, "mail")
        return F.array_join(F.zip_with(new, base, lambda x, b: F.char(x + b)), "")

    codes = F.transform(_characters(F.substring_index(m, "@", 1)), lambda c: F.ascii(c).cast("long"))
    return F.concat(_with(codes, letters), F.lit("@"), F.substring_index(m, "@", -1))


_MAPS = {"mail": _mail, "address": _address, "phone": _phone, "day": _day, "dotted": partial(_day, form="dd.MM.yyyy"),
         "slashed": partial(_day, form="dd/MM/yyyy"), "national": _national, "social": _social}


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with pseudonyms in ``text`` and ``replaced``, the number of values that changed.

    All rows and other columns stay; texts without such values, empty and null ones are
    unchanged.  Numbers that fail their check digit and impossible dates are left as
    they are.  ``replaced`` gets a number where ``documents`` has such a column.
    """
    found, count = free_name(documents.columns, "found"), free_name(documents.columns, "replaced")
    any_format = "|".join(FORMATS.values())

    def mapped(m: Column) -> Column:
        new = F.when(m.contains("@"), _mail(m, key))
        for kind in list(_MAPS)[1:]:
            new = new.when(m.rlike(f"^(?:{FORMATS[kind]})$"), _MAPS[kind](m, key))
        one = _with(F.coalesce(new.otherwise(m), m), lambda x: F.struct(x.alias("new"), (x != m).cast("int").alias("n")))
        return F.when(m.rlike(r"^\d[\d -]{12,}$") & m.rlike(f"^(?:{FORMATS['card']})$"), _cards(m, key)).otherwise(one)

    # Only texts with a digit or an at sign can hold a value.
    matches = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(any_format), F.lit(0)))
    rows = documents.withColumn(found, F.transform(matches, mapped))
    between = F.split(text, any_format, -1)
    joined = F.array_join(F.zip_with(between, found, lambda a, m: F.concat(a, F.coalesce(m["new"], F.lit("")))), "")
    return (rows.withColumn(count, F.coalesce(F.aggregate(found, F.lit(0), lambda n, m: n + m["n"]), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.size(found) > 0, joined).otherwise(F.col(text))).drop(found))


def document_pseudonyms(spark: SparkSession, root: str, key: str = "documents") -> DataFrame:
    """Every document with pseudonyms for its personal values: ``doc_id, text, replaced``."""
    return pseudonymise(read_table(spark, root, "documents").select("doc_id", "text"), key)
