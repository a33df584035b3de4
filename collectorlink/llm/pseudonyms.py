"""Personal data replaced by format-preserving pseudonyms.

E-mail addresses, phone, card, account and identity numbers, network
addresses, secrets and dates are found by pattern.  Each value is put through
a keyed Feistel network that maps digits to digits and letters to letters, so
a pseudonym looks like what it replaces.  Separators and case do not enter the
network: a value gets the same pseudonym wherever and however it is written,
and records stay linked across documents.  Without the key it can't be undone.

Validated values stay valid: card numbers with a right check digit get a right
one again, dates become other real dates, and network addresses stay within
their range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a domain name has at most 127 labels; the last may be followed by a full stop
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,24}(?![A-Za-z0-9])"
SECRET = r"(?<![A-Za-z0-9])(?:(?=[A-Fa-f]{0,30}\d)[A-Fa-f0-9]{32,128}|(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,64})(?![A-Za-z0-9])"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])|(?<![\d./])(?:0?[1-9]|[12]\d|3[01])([./])(?:0?[1-9]|1[0-2])\1(?:19|20)\d\d(?!\d)"
CARD = r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)"
# after a country code, groups of one digit count if seven digits follow in all, but don't end a number
PHONE = r"(?<![\w+])\+\d{1,3}(?=[ .(-])(?=(?:[ .()-]{0,3}\d){7})(?:[ .-]?\(?\d{1,4}\)?){1,5}[ .-]?\d{2,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?)(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}[-. ]\d{4}(?!\d)|(?<![\d-])\d{3}[-. ]\d{3}[-. ]\d{4}(?![\d-])"
IDENTITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ANY = "|".join([EMAIL, SECRET, ACCOUNT, ADDRESS, DATE.replace(r"\1", "[./]"), CARD, PHONE, IDENTITY])
# every value has an @, three digits close together, the start of a token or account, or a long hexadecimal run
HINT = r"@|\d\D{0,4}\d\D{0,4}\d|A[KS]IA[0-9A-Z]{16}|gh[pousr]_|sk-[A-Za-z0-9]{20}|[A-Z]{2}\d{2}|[A-Fa-f0-9]{32}"

ROUNDS = 4
FIRST_DAY, DAYS = "1900-01-01", (292, 250)  # 73,000 days, to November 2099


def _number(seed: Column, at: Column | int = 0) -> Column:
    """A number from 0 to 65,535 out of place ``at`` of a hexadecimal digest."""
    at = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substring(seed, at * 4 % 124 + 1, F.lit(4)), 16, 10).cast("int")


def _digest(key: Column, turn: int, value: Column) -> Column:
    return F.sha2(F.concat(key, F.lit(f"/{turn}/"), value.cast("string")), 512)


def _shifted(half: Column, seed: Column) -> Column:
    """Every digit and letter of ``half`` moved within its kind by the digest."""
    def moved(c: Column, i: Column) -> Column:
        by = _number(seed, i)
        letter = F.char((F.ascii(c) - 97 + by) % 26 + 97)
        return F.when(c.rlike("[0-9]"), ((F.ascii(c) - 48 + by) % 10).cast("string")).otherwise(letter)

    return F.array_join(F.transform(F.split(half, ""), moved), "")


def permuted(compact: Column, key: Column) -> Column:
    """Keyed permutation of lower-case letters and digits, each place keeping its kind."""
    middle = F.floor(F.length(compact) / 2).cast("int")
    left, right = F.substring(compact, F.lit(1), middle), F.substring(compact, middle + 1, F.length(compact))


    def one_round(turn: int) -> Callable[[Column], Column]:
        if turn % 2:
            return lambda h: F.array(_shifted(h[0], _digest(key, turn, h[1])), h[1])
        return lambda h: F.array(h[0], _shifted(h[1], _digest(key, turn, h[0])))

    halves = F.array(left, right)
    for turn in range(ROUNDS):
        # a lambda variable holds the halves, so that a round doesn't repeat the expression of the one before
        halves = F.transform(F.array(halves), one_round(turn))[0]
    return F.array_join(halves, "")


def _with_check_digit(compact: Column, key: Column) -> Column:
    """A card number's other digits permuted, and the check digit that fits them."""
    def total(digits: Column) -> Column:
        values = F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")),
        )
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    body = F.substring(compact, F.lit(1), F.length(compact) - 1)
    fits = (total(body) + F.substring(compact, -1, 1).cast("int")) % 10 == 0
    new = permuted(body, key)
    valid = F.transform(F.array(new), lambda b: F.concat(b, ((10 - total(b) % 10) % 10).cast("string")))[0]
    return F.when(fits, valid).otherwise(permuted(compact, key))


def _written_as(value: Column, compact: Column) -> Column:
    """``compact`` with the separators and upper-case letters of ``value``."""
    def placed(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^A-Za-z0-9]", ""))
        new = F.substring(compact, before + 1, F.lit(1))
        return F.when(~c.rlike("[A-Za-z0-9]"), c).when(c.rlike("[A-Z]"), F.upper(new)).otherwise(new)

    return F.array_join(F.transform(F.split(value, ""), placed), "")


def _kept_start(value: Column) -> Column:
    """The part of a value that names no one: a phone's country code, an account's country."""
    return F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d{2})|gh[a-z]_|sk-|A[KS]IA)", 0)


def _mixed_radix(parts: tuple[Column, Column], sizes: tuple[int, int], key: Column) -> tuple[Column, Column]:
    a, b = parts
    for turn in range(2):
        a = (a + _number(_digest(key, 2 * turn, b))) % sizes[0]
        b = (b + _number(_digest(key, 2 * turn + 1, a))) % sizes[1]
    return a, b


def _other_date(value: Column, key: Column) -> Column:
    """A real date in the same layout; null where ``value`` is no real date of the range."""
    iso = value.rlike(r"^\d{4}-")
    parts = F.split(value, "[./-]")
    padded = F.concat_ws("-", parts[2], F.lpad(parts[1], 2, "0"), F.lpad(parts[0], 2, "0"))
    day = F.datediff(F.when(iso, value).otherwise(padded).try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    inside = day.between(0, DAYS[0] * DAYS[1] - 1)
    high, low = _mixed_radix((F.floor(day / DAYS[1]).cast("int"), day % DAYS[1]), DAYS, key)
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (high * DAYS[1] + low).cast("int"))
    mark = F.regexp_extract(value, "[./-]", 0)
    local = F.concat(F.date_format(new, "dd"), mark, F.date_format(new, "MM"), mark, F.date_format(new, "yyyy"))
    return F.when(inside, F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(local))


def _other_address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    high, low = _mixed_radix((parts[0] * 256 + parts[1], parts[2] * 256 + parts[3]), (65536, 65536), key)
    bytes_ = [F.floor(high / 256), high % 256, F.floor(low / 256), low % 256]
    return F.concat_ws(".", *[b.cast("int").cast("string") for b in bytes_])


def pseudonym(value: Column, key: Column) -> Column:
    """What stands for one found value."""
    start = _kept_start(value)
    rest = F.substring(value, F.length(start) + 1, F.length(value))
    compact = F.lower(F.regexp_replace(rest, "[^A-Za-z0-9]", ""))
    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    address = F.substring(value, F.lit(1), F.length(value) - F.length(ending))
    mail = F.concat(_written_as(address, permuted(F.lower(F.regexp_replace(address, "[^A-Za-z0-9]", "")), key)), ending)
    card = _written_as(value, _with_check_digit(compact, key))

    def full(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(value.contains("@"), mail)
        .when(full(ADDRESS), _other_address(value, key))
        .when(full(DATE), F.coalesce(_other_date(value, key), value))
        .when(full(CARD), card)
        .otherwise(F.concat(start, _written_as(rest, permuted(compact, key))))
    )


def pseudonymised(text: Column, key: Column) -> Column:
    """Struct ``(text, n_replaced)``: the text with every found value replaced, and their number.

    Null stays null; all characters outside the values stay as they are.
    """
    values = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))

    def replaced(found: Column) -> Column:
        parts = F.zip_with(F.split(text, ANY, -1), found, lambda b, v: F.concat(b, F.when(v.isNull(), "").otherwise(pseudonym(v, key))))
        return F.struct(
            F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text).alias("text"),
            F.size(found).cast("long").alias("n_replaced"),
        )

    # the lambda variable holds the values, so that they are looked for once
    return F.transform(F.array(values), replaced)[0]


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced``, which replaces a column of that name.

    The ``key`` reaches the tasks as the result of a subquery, so neither query
    plans nor event logs show it.  An empty one is refused: anyone could undo
    the pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_replaced")]
    rows = docs.select(F.struct(*others).alias("given"), F.col(text).alias("text"), secret.alias("key"))
    found = rows.select("given", pseudonymised(F.col("text"), F.col("key")).alias("found"))
    return found.select(
        *[F.col("found.text").alias(c) if c == text else F.col(f"given.`{c}`") for c in docs.columns if c != "n_replaced"],
        "found.n_replaced",
    )
