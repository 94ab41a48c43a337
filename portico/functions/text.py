"""Text expressions: words, cleaning and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE_RUN = r"[ \t\n\r\f\u000B]+"


def split_words(text: Column, single_space: bool = False) -> Column:
    """Lower-cased words split on runs of white space, empty strings dropped;
    with ``single_space`` the text is split on each single space and empty
    strings are kept."""
    if single_space:
        return F.split(text, " ", -1)
    return F.filter(F.split(F.lower(text), WHITESPACE_RUN, -1), lambda w: w != "")


def ascii_letters_lower(text: Column) -> Column:
    """Delete everything but ASCII letters and spaces, then lower-case."""
    return F.lower(F.regexp_replace(text, r"[^A-Za-z ]", ""))


def extract_title(name: Column) -> Column:
    """First run of ASCII letters directly followed by a full stop; null when none."""
    t = F.regexp_extract(name, r"([A-Za-z]+)\.", 1)
    return F.when(t != "", t)


def last_element(arr: Column) -> Column:
    """Last array element, '' for an empty or null array."""
    return F.coalesce(F.try_element_at(arr, F.lit(-1)), F.lit(""))


def first_element(arr: Column) -> Column:
    """First array element, '' for an empty or null array."""
    return F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit(""))


def packaged_stop_words(language: str = "english") -> list[str] | None:
    """Spark's default stop-word list read from the installed MLlib jar
    (the list ``StopWordsRemover`` uses), without a running session.
    None when the jar cannot be found."""
    import glob
    import os
    import zipfile

    import pyspark

    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    for jar in jars:
        with zipfile.ZipFile(jar) as zf:
            name = f"org/apache/spark/ml/feature/stopwords/{language}.txt"
            if name in zf.namelist():
                return [w for w in zf.read(name).decode("utf-8").splitlines() if w]
    return None


def utf8_text(data: Column | str) -> Column:
    """Bytes as text; null where they are no valid UTF-8, so one bad byte does not end a job."""
    return F.try_validate_utf8((F.col(data) if isinstance(data, str) else data).cast("string"))
