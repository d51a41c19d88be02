"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, bank accounts (IBAN), phone numbers, IP addresses, dates, e-mail
addresses and quoted secrets are found by pattern and checked: card numbers and
accounts must have right check digits, an address four bytes, a date must exist.  A
Feistel network with a secret key then permutes each value within its format.  Only
the bare digits and letters take part, and separators return to their places, so the
same number gets the same pseudonym however it is written.  Links between documents
stay, and the result is again a valid card number, account, address or date.

Everything is a column expression; texts without a digit or an ``@`` pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
EMAIL = r"(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+"
SECRET = r"(?i:token|secret|password|api_?key)\s*[=:]\s*\"[^\"\s]{8,}\""
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
PERSONAL = "|".join((EMAIL, SECRET, ADDRESS, DATE, ACCOUNT, CARD, PHONE))
#: Country calling codes at the beginning of an international number.
CALLING_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: 1900-01-01 to 2099-12-31 has 319 x 229 days.
_FIRST_DAY, _DAYS = "1900-01-01", (319, 229)


def _noise(key: Column, *parts: Column) -> Column:
    """64 hex digits that depend on the key and on all parts."""
    return F.sha2(F.concat_ws("|", key, *(part.cast("string") for part in parts)), 256)


def _number(digest: Column, at: Column | int = 0) -> Column:
    """A number of 32 bits from a place in the digest."""
    return F.conv(F.substr(digest, F.lit(at) + 1, F.lit(8)), 16, 10).cast("long")


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: Column) -> Column:
    """A keyed permutation of the pairs of numbers below ``sizes``."""
    def turn(pair: Column, turn_no: Column) -> Column:
        new_left = (pair["left"] + _number(_noise(key, turn_no, pair["right"]))) % sizes[0]
        new_right = (pair["right"] + _number(_noise(key, turn_no, pair["left"]))) % sizes[1]
        even = turn_no % 2 == 0
        return F.struct(F.when(even, new_left).otherwise(pair["left"]).alias("left"),
                        F.when(even, pair["right"]).otherwise(new_right).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_characters(value: Column, key: Column) -> Column:
    """A keyed permutation of the strings of one format: digits stay digits, a-z and
    A-Z stay such letters, and everything else stays as it is.  Characters at even
    places are shifted by amounts that those at odd places give, then the reverse."""
    def shift(char: Column, by: Column) -> Column:
        code = F.ascii(char)
        moved = F.when(char.between("0", "9"), (code - 48 + by) % 10 + 48).when(
            char.between("a", "z"), (code - 97 + by) % 26 + 97).when(char.between("A", "Z"), (code - 65 + by) % 26 + 65)
        return F.when(F.length(char) == F.octet_length(char), F.coalesce(F.char(moved), char)).otherwise(char)

    def turn(state: Column, turn_no: Column) -> Column:
        still = F.array_join(F.filter(state["chars"], lambda _, i: i % 2 != turn_no % 2), "")
        state = F.struct(state["chars"].alias("chars"), _noise(key, turn_no, still).alias("digest"))
        return F.element_at(F.transform(F.array(state), lambda s: F.struct(F.transform(
            s["chars"], lambda char, i: F.when(i % 2 == turn_no % 2, shift(char, _number(s["digest"], (i * 3) % 56)))
            .otherwise(char)).alias("chars"))), 1)

    chars = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.substr(value, i, F.lit(1)))
    return F.array_join(F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(chars.alias("chars")), turn)["chars"], "")


def write_like(value: Column, bare: Column) -> Column:
    """``bare``, letters and digits alone, with the separators of ``value`` between them."""
    def place(i: Column) -> Column:
        char = F.substr(value, i, F.lit(1))
        used = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9A-Za-z]", ""))
        return F.when(char.rlike("[0-9A-Za-z]"), F.substr(bare, used, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), place), "")


def account_remainder(account: Column) -> Column:
    """Remainder by 97 of a bare account number: 1 if its check digits are right."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    return F.aggregate(
        F.sequence(F.lit(1), F.length(turned)), F.lit(0),
        lambda rest, i: F.when(F.substr(turned, i, F.lit(1)).between("0", "9"),
                               (rest * 10 + F.ascii(F.substr(turned, i, F.lit(1))) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(F.substr(turned, i, F.lit(1))) - 55) % 97))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches, or the value itself if
    it fails its check."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    digits = F.regexp_replace(value, "[^0-9]", "")

    at = F.instr(value, "@")
    email = F.concat(permute_characters(F.substr(value, F.lit(1), at - 1), key), F.substr(value, at))
    quote = F.instr(value, '"')
    secret = F.concat(F.substr(value, F.lit(1), quote), permute_characters(F.substr(value, quote + 1), key))

    octet = [F.split(value, r"\.")[i].cast("int") for i in range(4)]
    address = F.transform(F.array(permute_pair(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (65536, 65536), key)),
                          lambda pair: F.concat_ws(".", *(n.cast("string") for half in ("left", "right") for n in (
                              F.floor(pair[half] / 256), pair[half] % 256))))[0]

    day = F.datediff(value.try_cast("date"), F.lit(_FIRST_DAY).cast("date"))
    date = F.transform(F.array(permute_pair(F.floor(day / _DAYS[1]), day % _DAYS[1], _DAYS, key)),
                       lambda pair: F.date_add(F.lit(_FIRST_DAY).cast("date"), (
                           pair["left"] * _DAYS[1] + pair["right"]).cast("int")).cast("string"))[0]

    body = permute_characters(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    card = F.transform(F.array(body), lambda body: write_like(value, F.concat(body, F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
        lambda d: F.call_function("luhn_check", F.concat(body, d)))[0])))[0]

    country = F.when(value.startswith("+"), F.regexp_extract(digits, CALLING_CODE, 0)).otherwise("")
    phone = F.transform(F.array(F.concat(country, permute_characters(F.substr(digits, F.length(country) + 1), key))),
                        lambda bare: write_like(value, bare))[0]

    plain = F.replace(value, F.lit(" "), F.lit(""))
    unchecked = F.concat(F.substr(plain, F.lit(1), F.lit(2)), F.lit("00"), permute_characters(F.substr(plain, F.lit(5)), key))
    account = F.transform(F.array(unchecked), lambda bare: write_like(value, F.concat(
        F.substr(bare, F.lit(1), F.lit(2)), F.lpad((98 - account_remainder(bare)).cast("string"), 2, "0"),
        F.substr(bare, F.lit(5)))))[0]

    return (F.when(at > 0, email).when(quote > 0, secret)
            .when(whole(ADDRESS), F.when(F.greatest(*octet) < 256, address).otherwise(value))
            .when(whole(DATE), F.when(day.isNotNull(), date).otherwise(value))
            .when(whole(ACCOUNT), F.when(account_remainder(plain) == 1, account).otherwise(value))
            .when(whole(CARD) & F.call_function("luhn_check", digits), card)
            .when(whole(PHONE), phone).otherwise(value))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all its columns and personal data in ``text`` replaced, and the
    number of changed values in a new last column ``n_replaced``.

    Null texts stay null with 0 values.  A column that is already named
    ``n_replaced`` is replaced.  Each row is handled on its own.
    """
    names = [name for name in docs.columns if name != "n_replaced"]
    secret = F.lit(key)
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    new = F.transform(found, lambda value: pseudonym(value, secret))
    changed = F.when(F.col("text").rlike("[0-9@\"]"), F.struct(
        F.split("text", PERSONAL).alias("between"), found.alias("old"), new.alias("new")))
    rows = docs.select(F.struct(*names).alias("row"), changed.alias("personal"))
    text = F.array_join(F.flatten(F.zip_with(
        "personal.between", "personal.new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    count = F.size(F.filter(F.zip_with("personal.old", "personal.new", lambda a, b: a != b), lambda x: x))
    return rows.select(
        *(F.coalesce(text, "row.text").alias(name) if name == "text" else F.col("row").getField(name).alias(name)
          for name in names),
        F.when(F.col("personal").isNull(), 0).otherwise(count).cast("long").alias("n_replaced"))
