"""Column-level transforms of the registry load.

Each function maps Columns to a Column built only from Spark's native
expressions, so a whole derivation stays inside generated JVM code with no
Python evaluation on the hot path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta import contract as C

# A delimited field, matched with the ';' in front of it (the record is given a
# leading ';' so that no match is ever empty): a quoted field runs to the next
# quote that is not doubled (or to the end of the record when the quote never
# closes) and anything up to the next separator after it is ignored; an
# unquoted field runs to the next ';'. Group 1 holds quoted content, group 2
# unquoted content; exactly one is used.
FIELD_PATTERN = r';(?:"((?:[^"]|"")*+)(?:"[^;]*+|\z)|([^;]*+))'

# Capital after the thousands dots are dropped and the decimal comma is turned
# into a dot: an optional minus, digits, and an optional fraction.
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

KEY_PATTERN = r"\A[0-9]{1,8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latin1_decode(raw: Column | str) -> Column:
    """Bytes in ISO-8859-1 to text: byte b becomes U+00b, so no byte is invalid."""
    return F.decode(_col(raw), "ISO-8859-1")


# Every field quoted, with no quote inside any field: the fields are exactly the
# pieces between '";"' once the outer quotes are dropped.
ALL_QUOTED_PATTERN = r'\A"[^"]*+"(?:;"[^"]*+")*+\z'


def split_fields(text: Column | str) -> Column:
    """All fields of a ';'-separated, '"'-quoted record as array<string>.

    Quoted and unquoted empty fields both give ''; '""' inside quotes is one quote.
    Two common shapes take a plain split: records with no quote at all, and
    records whose every field is quoted with no quote inside. Anything else
    goes through the general field pattern.
    """
    t = _col(text)
    no_quotes = ~F.contains(t, F.lit('"'))
    all_quoted = t.rlike(ALL_QUOTED_PATTERN)
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    return (
        F.when(no_quotes, F.split(t, ";", -1))
        .when(all_quoted, F.split(inner, '";"', -1))
        .otherwise(_split_general(t))
    )


def _split_general(t: Column) -> Column:
    marked = F.concat(F.lit(";"), t)
    quoted = F.regexp_extract_all(marked, F.lit(FIELD_PATTERN), 1)
    plain = F.regexp_extract_all(marked, F.lit(FIELD_PATTERN), 2)
    return F.zip_with(quoted, plain, lambda q, p: F.concat(F.regexp_replace(q, '""', '"'), p))


def nz(c: Column | str) -> Column:
    """'' becomes NULL; everything else, white space included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_valid_key(c0: Column | str) -> Column:
    """True when the raw key is 1 to 8 ASCII digits, tested untrimmed. NULL is not valid."""
    return F.coalesce(_col(c0).rlike(KEY_PATTERN), F.lit(False))


def key_zero_pad(c0: Column | str, width: int = C.KEY_WIDTH) -> Column:
    """Left-pad a valid key with zeros. lpad truncates longer input, so reject those first."""
    return F.lpad(_col(c0), width, "0")


def name_normalize(c1: Column | str) -> Column:
    """NULL -> '', strip the WS set at both ends, full Unicode upper case."""
    return F.upper(F.btrim(F.coalesce(_col(c1), F.lit("")), F.lit(C.WS)))


def locale_number_parse(c4: Column | str, on_error: str = "zero") -> Column:
    """'1.234,56' -> 1234.56; '' -> 0.0. Never NULL, NaN or infinite.

    Other text that is no number gives 0.0 too, or with on_error="fail" ends the job with an error that shows it.
    """
    if on_error not in ("zero", "fail"):
        raise ValueError(f"on_error must be 'zero' or 'fail', not {on_error!r}")
    v = F.when(~is_unreadable_number(c4), _decimal_text(c4).try_cast("double"))
    number = F.when(v.isNotNull() & (F.abs(v) < F.lit(float("inf"))), v)
    if on_error == "fail":
        shown = F.concat(F.lit("share capital is no number: "), _col(c4))
        number = number.when(is_unreadable_number(c4), F.raise_error(shown).cast("double"))
    return number.otherwise(F.lit(0.0))


def _decimal_text(c4: Column | str) -> Column:
    return F.translate(_col(c4), ",.", ".")


def is_unreadable_number(c4: Column | str) -> Column:
    """True for text other than '' that has not the form of a number; white space alone counts as such text."""
    return F.coalesce((_col(c4) != "") & ~_decimal_text(c4).rlike(DECIMAL_PATTERN), F.lit(False))


def code_default_fill(c5: Column | str, default: str = C.SIZE_DEFAULT_CODE) -> Column:
    """Blank size code -> '00'; other codes pass through as written."""
    return F.coalesce(nz(c5), F.lit(default))


def code_label_lookup(code: Column | str) -> Column:
    """Size code -> size label, unknown or NULL codes -> the not-informed label."""
    code = _col(code)
    expr = None
    for k, label in C.SIZE_LABELS.items():
        expr = F.when(code == k, label) if expr is None else expr.when(code == k, label)
    return expr.otherwise(F.lit(C.SIZE_UNKNOWN_LABEL))


def blank_to_null(c6: Column | str) -> Column:
    """Blank government body -> NULL, no trimming or case change."""
    return nz(c6)


def numeric_banding(capital: Column | str) -> Column:
    """Capital -> band label: a zero band, then inclusive upper edges; NULL stays NULL."""
    v = _col(capital)
    expr = F.when(v == 0, F.lit(C.CAPITAL_ZERO_BAND))
    for edge, label in C.CAPITAL_BANDS:
        expr = expr.when(v <= edge, F.lit(label))
    return F.when(v.isNotNull(), expr.otherwise(F.lit(C.CAPITAL_TOP_BAND)))


def digit_suffix_flag(name: Column | str, n: int = C.MEI_SUFFIX_DIGITS) -> Column:
    """True when the text ends in at least n ASCII digits; NULL text gives NULL."""
    return _col(name).rlike(r"[0-9]{%d}\z" % n)


def prefix_group_lookup(code: Column | str) -> Column:
    """First character of the legal-nature code -> group label; NULL or other -> OUTROS."""
    first = F.substring(_col(code), 1, 1)
    expr = None
    for k, label in C.NATURE_GROUPS.items():
        expr = F.when(first == k, label) if expr is None else expr.when(first == k, label)
    return expr.otherwise(F.lit(C.NATURE_OTHER_GROUP))


def presence_flag(c6: Column | str) -> Column:
    """True when the field is neither NULL nor ''; a single space counts as filled."""
    return nz(c6).isNotNull()


def load_timestamp(at: str) -> Column:
    """The load time as a zone-less timestamp, from 'YYYY-MM-DD HH:MM:SS' text.

    Passing text (not a Python datetime) keeps the session time zone out of it.
    """
    return F.lit(at).cast("timestamp_ntz")


def has_bad_encoding(name: Column | str) -> Column:
    """True when the text holds U+FFFD or a C0/C1 control character."""
    return _col(name).rlike(r"[\x{FFFD}\x{0000}-\x{001F}\x{007F}-\x{009F}]")


def has_latin1_high(name: Column | str) -> Column:
    """True when the text holds any character from U+0080 to U+00FF."""
    return _col(name).rlike(r"[\x{0080}-\x{00FF}]")


def fixed_digits(c: Column | str, n: int) -> Column:
    """True when the text is exactly n ASCII digits."""
    return _col(c).rlike(r"\A[0-9]{%d}\z" % n)


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put several one-row results with distinct column names into one row.

    The rows are stacked with the missing columns NULL and folded by one global
    aggregate that takes each column's single non-NULL value, so no join is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
