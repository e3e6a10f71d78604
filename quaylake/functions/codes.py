"""Expressions over coded text: mode codes, times, dates, geographic scopes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaylake.functions.lookups import (
    DEFAULT_MODE_RANK,
    GEO_RANK,
    MODE_CODES,
    MODE_RANK,
    ON_DEMAND_SUFFIX,
    UNKNOWN_GEO_RANK,
    UNKNOWN_MODE,
)
from quaylake.functions.text import strip_blanks

_PLAIN_DECIMAL = r"^(0|[1-9][0-9]{0,8})$"
_SIGNED_INTEGER = r"^[+-]?[0-9]+$"


def mode_label(route_type: Column) -> Column:
    """Mode label of a route_type code; unknown codes (incl. '', '03') -> 'non renseigné', null -> null."""
    code_text = strip_blanks(route_type)
    code = F.when(code_text.rlike(_PLAIN_DECIMAL), code_text.cast("int"))
    label = None
    for name, singles, ranges in MODE_CODES:
        tests = [code.isin(singles)] + [code.between(lo, hi) for lo, hi in ranges]
        cond = reduce(lambda a, b: a | b, tests)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return F.when(route_type.isNull(), F.lit(None).cast("string")).otherwise(
        label.otherwise(F.lit(UNKNOWN_MODE))
    )


def on_demand_label(label: Column, fully_on_demand: Column) -> Column:
    """Append ' TAD' to the label of a fully on-demand route."""
    return F.when(F.coalesce(fully_on_demand, F.lit(False)), F.concat(label, F.lit(ON_DEMAND_SUFFIX))).otherwise(label)


def mode_rank(label: Column) -> Column:
    """Priority of a mode label (train 1 ... bus 4); anything else, null included, 999."""
    rank = None
    for name, value in MODE_RANK.items():
        rank = F.when(label == name, F.lit(value)) if rank is None else rank.when(label == name, F.lit(value))
    return rank.otherwise(F.lit(DEFAULT_MODE_RANK)).cast("int")


def arrival_hour(time_text: Column) -> Column:
    """Hour of an 'H:MM:SS' text without wrapping past midnight ('31:00:00' -> 31, 'x' -> null)."""
    head = strip_blanks(F.substring_index(time_text, ":", 1))
    return F.when(head.rlike(_SIGNED_INTEGER), head.try_cast("int"))


def clock_seconds(time_text: Column) -> Column:
    """Seconds after midnight of 'H:MM:SS' or 'HH:MM:SS', hours past 23 too; null for other text."""
    hours, minutes, seconds = (F.split_part(time_text, F.lit(":"), F.lit(part)).cast("bigint") for part in (1, 2, 3))
    return F.when(time_text.rlike("^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$"), hours * 3600 + minutes * 60 + seconds)


def whole_number(text: Column) -> Column:
    """The integer that a text with outer blanks ignored is, else null."""
    plain = strip_blanks(text)
    return F.when(plain.rlike(_SIGNED_INTEGER), plain.try_cast("bigint"))


def report_date(yyyymmdd: Column) -> Column:
    """'20261026' -> '26/10/2026'; anything that is not a real YYYYMMDD date -> null."""
    text = strip_blanks(yyyymmdd)
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.date_format(parsed, "dd/MM/yyyy"))


def geo_rank(scope: Column) -> Column:
    """Rank of a geographic scope (commune 0 ... pays 4); unknown or null 99."""
    rank = None
    for name, value in GEO_RANK.items():
        rank = F.when(scope == name, F.lit(value)) if rank is None else rank.when(scope == name, F.lit(value))
    return rank.otherwise(F.lit(UNKNOWN_GEO_RANK)).cast("int")


def compact_date(iso_date: str) -> str:
    """'2026-10-26' -> '20261026', the form dates take in calendar files."""
    return iso_date.replace("-", "")
