"""Column expressions for the cell-level cleaning rules.

All of them are built from native Spark expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s under the (?U) flag) plus the ASCII
# separator controls 0x1C-0x1F, which a text ``strip`` also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"

# Words that mean "no period" once stripped, compared case-insensitively.
NULL_PERIOD_WORDS = ("nan", "total", "totals")

# A whole value that is a plain signed decimal number, optional exponent,
# with surrounding white space allowed; group 1 is the number.
_DECIMAL_PATTERN = (rf"(?U)^{_WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*\z")
# A run of digits and dots that forms one valid unsigned decimal.
_UNSIGNED_DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner text stays."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """Strip surrounding white space; an empty result becomes null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def normalize_period(c: Column | str) -> Column:
    """Canonical period label: school year ``YYYY-yy``, month ``YYYY-MM``,
    ``Fall YYYY``, or the label without spaces (``Summer2024``).

    Blank, ``nan``, ``total`` and ``totals`` give null. The rule is idempotent.
    Surrounding white space is stripped and every space removed (which also
    turns ``2021 - 2022`` into ``2021-2022``) in a single regex pass.
    """
    raw = _col(c)
    squeezed = F.regexp_replace(raw, rf"(?U)^{_WS}+|{_WS}+\z| ", "")
    null_word = raw.rlike(rf"(?iU)^{_WS}*({'|'.join(NULL_PERIOD_WORDS)}){_WS}*$")
    years = F.regexp_extract(squeezed, r"^[0-9]{4}[-/][0-9]{0,2}([0-9]{2})", 1)
    return (
        F.when((squeezed == "") | null_word, F.lit(None).cast("string"))
        .when(squeezed.rlike(r"(?i)^fall[0-9]{4}$"),
              F.concat(F.lit("Fall "), F.substring(squeezed, 5, 4)))
        .when(years != "", F.concat(F.substring(squeezed, 1, 4), F.lit("-"), years))
        .otherwise(squeezed)
    )


def coerce_number(c: Column | str) -> Column:
    """The value as a double only when the whole (stripped) text is a decimal
    number such as ``40``, ``-3``, ``37.5`` or ``1e3``; anything else, including
    ``1,200``, ``45*``, ``NaN`` and infinities, gives null."""
    number = F.regexp_extract(_col(c), _DECIMAL_PATTERN, 1)
    v = F.when(number != "", number.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def first_number(c: Column | str) -> Column:
    """The first run of digits and dots after deleting commas, as a double.

    ``4,200 all / 900 teen`` gives 4200, ``30-40 a week`` gives 30, ``-5``
    gives 5; a run such as ``.`` or ``1.2.3`` is not a number and gives null.
    """
    run = F.regexp_extract(F.replace(_col(c), F.lit(","), F.lit("")), r"[0-9.]+", 0)
    return F.when(run.rlike(_UNSIGNED_DECIMAL_PATTERN), run.try_cast("double"))


def label_parts(c: Column | str) -> Column:
    """Lines of a multi-line label, each stripped, blank lines dropped."""
    parts = F.transform(F.split(_col(c), "\n"), strip_ws)
    return F.filter(parts, lambda p: p != "")


def split_label(c: Column | str) -> Column:
    """Struct (entity, metric, student_group) from a multi-line label.

    One line ``a`` gives (a, a, null); two give (a, b, null); three or more give
    (first, middle lines joined by a newline, last).
    """
    parts = label_parts(c)
    n = F.size(parts)
    entity = F.when(n >= 1, F.get(parts, 0))
    metric = (
        F.when(n == 1, F.get(parts, 0))
        .when(n == 2, F.get(parts, 1))
        .when(n >= 3, F.array_join(F.slice(parts, F.lit(2), F.greatest(n - 2, F.lit(1))), "\n"))
    )
    group = F.when(n >= 3, F.get(parts, n - 1))
    return F.struct(entity.alias("entity"), metric.alias("metric"), group.alias("student_group"))


def code_array(codes: Sequence[str] | Column) -> Column:
    """Partner codes in list order as an array column (a literal list, or a
    column such as a scalar subquery over the code table; a subquery must be
    projected as a column before a lambda function can use it)."""
    if isinstance(codes, Column):
        return codes
    return F.array(*[F.lit(code) for code in codes]) if codes else F.array().cast("array<string>")


def tag_partner(c: Column | str, codes: Sequence[str] | Column) -> Column:
    """The first partner code, in list order, found case-sensitively in the
    text; null when none is found or the text is null."""
    text = _col(c)
    return F.get(F.filter(code_array(codes), lambda k: F.instr(text, k) > 0), 0)


def school_year_cell(c: Column | str) -> Column:
    """School year named by a header cell, or null when the cell is no year.

    A year is exactly four digits, or four digits, ``-`` and two to four digits
    once spaces are removed (``2021 - 2022`` gives ``2021-22``). Slash forms
    are not years.
    """
    s = strip_ws(c)
    squeezed = F.replace(s, F.lit(" "), F.lit(""))
    return (
        F.when(s.rlike(r"^[0-9]{4}$"), s)
        .when(squeezed.rlike(r"^[0-9]{4}-[0-9]{2,4}$"),
              F.concat(F.substring(squeezed, 1, 4), F.lit("-"), F.substring(squeezed, -2, 2)))
    )


def round_half_even_1(x: Column) -> Column:
    """Round to one decimal with halves going to the even digit (6.25 -> 6.2)."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def is_month(c: Column | str) -> Column:
    """True for months ``YYYY-MM`` with MM from 01 to 12."""
    return _col(c).rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def is_school_year(c: Column | str) -> Column:
    """True for school years ``YYYY-yy``, yy being the last two digits of the
    year after YYYY; months such as ``2023-04`` are none."""
    p = _col(c)
    follows = F.substring(p, 6, 2).try_cast("int") == (F.substring(p, 1, 4).try_cast("int") + 1) % 100
    return p.rlike(r"^[0-9]{4}-[0-9]{2}$") & follows


def school_year_of_month(c: Column | str) -> Column:
    """School year ``YYYY-yy``, August to July, that a month ``YYYY-MM`` is in."""
    p = _col(c)
    y, m = F.substring(p, 1, 4).try_cast("int"), F.substring(p, 6, 2).try_cast("int")
    start = F.when(m >= 8, y).otherwise(y - 1)
    return F.concat(F.lpad(start.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def school_year_of(c: Column | str) -> Column:
    """School year ``YYYY-yy`` that a normalised period falls in; school years
    run from August to July.

    ``YYYY-yy`` labels whose second part is the next year are kept; months
    ``YYYY-MM`` (01-12) go to the year starting in that August or the August
    before; ``Fall YYYY`` starts year ``YYYY``, while spring, summer and winter
    of ``YYYY`` end it. Anything else (``Totals``, null, unknown words) gives
    null.
    """
    p = _col(c)
    y, t = F.substring(p, 1, 4).try_cast("int"), F.substring(p, 6, 2).try_cast("int")
    season = F.lower(F.regexp_extract(p, r"(?i)^(fall|spring|summer|winter) ?[0-9]{4}$", 1))
    season_year = F.substring(p, -4, 4).try_cast("int")
    start = (
        F.when(p.rlike(r"^[0-9]{4}-[0-9]{2}$"),
               F.when(t == (y + 1) % 100, y).when(t.between(8, 12), y).when(t.between(1, 7), y - 1))
        .when(season == "fall", season_year)
        .when(season != "", season_year - 1)
    )
    # concat gives null when the start year is null.
    return F.concat(start.cast("string"), F.lit("-"), F.lpad(((start + 1) % 100).cast("string"), 2, "0"))
