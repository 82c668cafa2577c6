"""Text cleaning expressions: phones, tax ids, names, tiers and labels.

All of them are built from Spark SQL functions so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c) -> Column:
    """Keep the decimal digits of a text, dropping everything else."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def blank_to_null(c) -> Column:
    """Trimmed text, or null when the text is null or only whitespace."""
    t = F.trim(_col(c))
    return F.when(F.length(t) > 0, t)


def normalize_phone(c) -> Column:
    """Brazilian mobile phone as ``(DD)NNNNN-NNNN``, or null.

    Digits are kept and the last eleven taken, which drops a country code.
    A ten-digit number (an old landline-style mobile) gets the ninth digit
    inserted after the area code. Any other length is not a phone.
    """
    d = digits_only(c)
    d = F.when(F.length(d) > 11, F.substring(d, -11, 11)).otherwise(d)
    d = F.when(F.length(d) == 10, F.concat(F.substring(d, 1, 2), F.lit("9"), F.substring(d, 3, 8))).otherwise(d)
    return F.when(
        F.length(d) == 11,
        F.concat(F.lit("("), F.substring(d, 1, 2), F.lit(")"), F.substring(d, 3, 5), F.lit("-"),
                 F.substring(d, 8, 4)),
    )


def cpf_check_ok(c) -> Column:
    """True when a CPF has eleven digits, not all equal, and both check digits right.

    Check digit rule: ``(10 * weighted sum) mod 11 mod 10`` with weights 10..2
    over the first nine digits for the first, 11..2 over the first ten for the
    second. Null input gives false.
    """
    d = digits_only(c)

    def digit(i: int) -> Column:
        return F.substring(d, i, 1).cast("int")

    s1 = sum(digit(i) * (11 - i) for i in range(1, 10))
    s2 = sum(digit(i) * (12 - i) for i in range(1, 11))
    ok = (
        (F.length(d) == 11)
        & ~all_same_digit(d)
        & ((s1 * 10) % 11 % 10 == digit(10))
        & ((s2 * 10) % 11 % 10 == digit(11))
    )
    return F.coalesce(ok, F.lit(False))


def all_same_digit(d: Column) -> Column:
    return F.length(F.regexp_replace(d, F.substring(d, 1, 1), "")) == 0


def full_name_ok(c) -> Column:
    """At least two words of two or more characters; null gives false."""
    words = F.filter(F.split(F.trim(_col(c)), r"\s+"), lambda w: F.char_length(w) >= 2)
    return F.coalesce(F.size(words) >= 2, F.lit(False))


def tier_label(c) -> Column:
    """Driver tier trimmed, first letter upper and the rest lower; blank is null."""
    t = blank_to_null(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def trim_upper(c) -> Column:
    """Trimmed upper-case text (state codes), blank is null."""
    return F.upper(blank_to_null(c))


def label_from(mapping: dict, c) -> Column:
    """Label a code from a lookup given as a parameter; unknown or null gives null."""
    if not mapping:
        return F.lit(None).cast("string")
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, _col(c))


# Terminal controls by ECMA-48: strings for the terminal (titles, links) up to their
# terminator, control sequences with parameter, intermediate and final bytes, and
# escape sequences with intermediate and final bytes.
CONTROL_STRING = r"\x1B[PX\]^_](?s:.*?)(?:\x1B\\|\x07)"
CONTROL_SEQUENCE = r"(?:\x1B\[|\x9B)[\x30-\x3F]*[\x20-\x2F]*[\x40-\x7E]"
ESCAPE_SEQUENCE = r"\x1B[\x20-\x2F]*[\x30-\x7E]"
# Line breaks as Python's str.splitlines counts them.
LINE_BREAK = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085  ]"


def clean_console_text(c) -> Column:
    """Console output without terminal controls and without blank lines, lines joined by newlines."""
    controls = "|".join([CONTROL_STRING, CONTROL_SEQUENCE, ESCAPE_SEQUENCE])
    lines = F.split(F.regexp_replace(_col(c), controls, ""), LINE_BREAK)
    return F.array_join(F.filter(lines, lambda line: ~line.rlike(r"(?U)^\s*$")), "\n")


def fenced_blocks(c, lang: str) -> Column:
    """Contents of the fenced Markdown code blocks in ``lang``, in order, with their line ends.

    A fence is a line of three or more backticks or tildes, indented by up to
    three spaces. The opening one names the language in either case; the block
    ends at a fence of the same kind and at least the same length, or with the text.
    """
    opening = rf"^ {{0,3}}(`{{3,}}|~{{3,}})[ \t]*{lang}(?:[ \t][^\n]*)?\r?\n"
    closing = r"^ {0,3}\1[`~]*[ \t]*\r?$"
    return F.regexp_extract_all(_col(c), F.lit(rf"(?ims){opening}(.*?)(?:{closing}|\z)"), 2)
