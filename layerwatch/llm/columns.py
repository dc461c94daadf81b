"""Column expressions shared by the corpus operators, and helpers for passing input columns through an operator."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["no_id", "doc", "version"]

# Matches scheme, credentials, host (group 1), port and path (group 2). Everything except the host is optional.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a text, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace. Null produces an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in a text."""
    return F.size(words(text)).cast("long")


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, without credentials, port or trailing dot. Null if there is no host."""
    return F.nullif(
        F.regexp_replace(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.$", ""),
        F.lit(""),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path of a URL, without the query or fragment."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def document_key_columns() -> dict[str, Column]:
    """Return three non-null sort key columns that order documents by ``doc_id`` (nulls last), then by ``text`` hash."""
    doc_id = F.col("doc_id").cast("long")
    return dict(
        zip(
            DOCUMENT_KEY,
            [doc_id.isNull(), F.coalesce(doc_id, F.lit(0)), F.xxhash64("text")],
        )
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stash_columns(
    rows: DataFrame, keep: Sequence[str] | None = None, **inputs: Column
) -> DataFrame:
    """Rename all columns, or those in ``keep``, to temporary aliases to avoid collisions, and append the ``inputs``."""
    passthrough = ["*"] if keep is None else keep
    return rows.select(*passthrough, *inputs.values()).toDF(
        *stashed_column_names(rows.select(*passthrough)), *inputs
    )


def stashed_column_names(rows: DataFrame) -> list[str]:
    """Return the temporary aliases that :func:`stash_columns` assigns to the columns of ``rows``."""
    return [f"_carried_{i}" for i in range(len(rows.columns))]


def restore_columns(
    result: DataFrame, rows: DataFrame, added_cols: Sequence[str] = ()
) -> DataFrame:
    """Undo :func:`stash_columns`: select the columns of ``rows`` under their original names, then ``added_cols``.

    An added column replaces any original column with the same name, compared case-insensitively.
    """
    replaced = {name.lower() for name in added_cols}
    aliases = zip(stashed_column_names(rows), rows.columns)
    return result.select(
        *(
            F.col(alias).alias(name)
            for alias, name in aliases
            if name.lower() not in replaced
        ),
        *added_cols,
    )
