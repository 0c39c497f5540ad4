"""Film titles. `雾港纸鸢（IMAX） (国语)` and `雾港纸鸢` are one film in two formats."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
)

# A tag runs from a full-width or ASCII opening parenthesis to the first matching one on that line.
TAG_PATTERN = r"（[^）\n]*+）|\([^)\n]*+\)"
# Unicode separators and whitespace control characters. Listed explicitly because \s matches
# this set in Python but not in Java.
WHITESPACE_CHARS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"


def clean_title(title: str) -> Column:
    """Remove tags and whitespace from a title; null if the result is empty."""
    # Most titles are already clean, and checking is much cheaper than running the replacement.
    needs_cleaning = f"{title} RLIKE r'[（({WHITESPACE_CHARS}]'"
    cleaned = f"regexp_replace({title}, r'{TAG_PATTERN}|[{WHITESPACE_CHARS}]+', '')"
    return expr(f"nullif(if({needs_cleaning}, {cleaned}, {title}), '')")


def title_tags(title: str) -> Column:
    """Extract distinct tags, removing parentheses and whitespace and uppercasing ASCII letters."""

    def normalize_tag(tag: Column) -> Column:
        content = regexp_replace(
            tag.substr(lit(2), length(tag) - 2), f"[{WHITESPACE_CHARS}]+", ""
        )
        return translate(content, string.ascii_lowercase, string.ascii_uppercase)

    tags = transform(regexp_extract_all(title, lit(TAG_PATTERN), 0), normalize_tag)
    return array_distinct(array_remove(tags, ""))


def normalize_film_title(film: str) -> str:
    """Apply the `clean_title` rules to a job's film parameter so it matches stored titles."""
    title = re.sub(rf"{TAG_PATTERN}|\s+", "", film)
    if not title:
        raise ValueError(f"nothing is left of the title {film!r} after cleaning")
    return title
