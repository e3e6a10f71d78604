"""Text expressions for stop names, headers and identifiers.

Everything here is a JVM expression except ``fold_accents``: Spark has no
Unicode compatibility decomposition, so that one step is a vectorised pandas
UDF.  Callers apply it to distinct values (stop names, header fields), never
to per-call rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.functions.lookups import ABBREVIATIONS, STOP_WORDS

# Unicode white space (Java's \s is ASCII only).
_BLANK = r"[\s\p{Z}\x{FEFF}]"


def _make_fold_udf():
    # Built in a closure so the function ships to executors by value: Python
    # workers need only the standard library, not this package.
    def fold_series(values: pd.Series) -> pd.Series:
        import unicodedata

        def fold(text):
            decomposed = unicodedata.normalize("NFKD", text)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return values.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, T.StringType())


fold_accents = _make_fold_udf()
fold_accents.__doc__ = 'NFKD-decompose and drop combining marks ("Église" -> "Eglise", "ﬁ" -> "fi").'


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{_BLANK}+|{_BLANK}+$", "")


def clean_column_name(raw: Column) -> Column:
    """Header field -> snake_case column name (' Stop ID ' -> 'stop_id', '***' -> 'col')."""
    folded = F.lower(fold_accents(raw))
    snake = F.regexp_replace(F.regexp_replace(folded, "[^a-z0-9]+", "_"), "^_+|_+$", "")
    return F.when(snake == "", F.lit("col")).otherwise(snake)


def reduce_stop_name(name: Column) -> Column:
    """Comparable key of a stop name: accent-free, lower case, no stop words, abbreviated.

    'Avenue de l'Église 2' -> 'av eglise'.  A name left without words gives its
    lower-cased original; null and '' pass through.
    """
    spaced = F.regexp_replace(F.lower(fold_accents(name)), r"[^\p{L}]+", " ")
    words = F.split(F.trim(spaced), " ")
    stop_words = F.array(*[F.lit(w) for w in STOP_WORDS])
    abbreviations = F.create_map(*[F.lit(x) for kv in ABBREVIATIONS.items() for x in kv])
    kept = F.filter(words, lambda w: (F.length(w) > 1) & ~F.array_contains(stop_words, w))
    abbreviated = F.transform(kept, lambda w: F.coalesce(F.try_element_at(abbreviations, w), w))
    return (
        F.when(name.isNull(), F.lit(None).cast("string"))
        .when(name == "", F.lit(""))
        .when(F.size(abbreviated) == 0, F.lower(name))
        .otherwise(F.array_join(abbreviated, " "))
    )


def display_name(name: Column) -> Column:
    """Trim, then capitalise every run of letters, combining accents included ('gare de saint-éloi' -> 'Gare De Saint-Éloi')."""
    runs = F.regexp_extract_all(strip_blanks(name), F.lit(r"(\p{L}[\p{L}\p{M}]*|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2))))
        ).otherwise(r),
    )
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def prefix_id(dataset_id: Column, value: Column) -> Column:
    """Namespace an id with its feed: '<dataset_id>_<id>'; null stays null."""
    return F.concat(dataset_id, F.lit("_"), value)


def prefix_parent(dataset_id: Column, parent: Column) -> Column:
    """Namespace a parent_station only when it names one (null and '' are kept)."""
    return F.when(parent.isNotNull() & (parent != ""), prefix_id(dataset_id, parent)).otherwise(parent)


def trailing_word(value: Column) -> Column:
    """Longest trailing run of Unicode word characters, null when the text ends otherwise."""
    found = F.regexp_extract(value, r"(?U)(\w+)\z", 1)
    return F.when(found == "", F.lit(None).cast("string")).otherwise(found)
