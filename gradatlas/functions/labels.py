"""Date, link and file URL helpers for release labels such as ``R2020Q3``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lpad,
    nullif,
    regexp_extract,
    replace,
    substring,
    substring_index,
    transform,
    when,
)

# Release label format and the release file path relative to the site URL.
LABEL_PATTERN = "R[0-9]{4}Q[1-4]"
LABEL_PLACEHOLDER = "VINTAGE"
FILE_TEMPLATE = "VINTAGE/all/earnings_all.csv.gz"


def label_year(label: Column | str) -> Column:
    return substring(label, 2, 4)


def label_quarter(label: Column | str) -> Column:
    return substring(label, 7, 7)


def quarter_start_month(quarter: Column) -> Column:
    """Return the quarter's first month as two digits, or null if the quarter is not 1 to 4."""
    month = lpad((quarter.cast("int") * 3 - 2).cast("string"), 2, "0")
    return when(quarter.isin("1", "2", "3", "4"), month)


def release_month(label: Column | str) -> Column:
    """Format a label as ``yyyy-MM``: ``R2020Q3`` becomes ``2020-07``."""
    return concat(
        label_year(label), lit("-"), quarter_start_month(label_quarter(label))
    )


def release_period(label: Column | str) -> dict[str, Column]:
    """Parse a label into ``year``, ``quarter``, ``month`` and ``date_release`` string columns."""
    quarter = label_quarter(label)
    return {
        "year": label_year(label),
        "quarter": quarter,
        "month": quarter_start_month(quarter),
        "date_release": release_month(label),
    }


def quarter_index(label: Column | str) -> Column:
    """Convert a label to a sequential quarter index for measuring intervals between releases."""
    quarter = label_quarter(label).try_cast("int")
    return when(quarter.between(1, 4), label_year(label).try_cast("int") * 4 + quarter)


def quarter_start(label: Column | str) -> Column:
    """Return the first day of the label's quarter."""
    return release_month(label).try_cast("date")


def extract_release_labels(hrefs: Column | str) -> Column:
    """Extract distinct labels from an array of hrefs, accepting only exact ``<label>/`` matches."""
    release_hrefs = F.filter(hrefs, lambda href: href.rlike(rf"\A{LABEL_PATTERN}/\z"))
    return array_distinct(
        transform(release_hrefs, lambda href: substring_index(href, "/", 1))
    )


def build_release_url(
    site: Column | str, label: Column | str, template: str = FILE_TEMPLATE
) -> Column:
    """Build the URL of a release file."""
    return concat(site, replace(lit(template), lit(LABEL_PLACEHOLDER), label))


def parse_release_url(
    url: Column | str, template: str = FILE_TEMPLATE
) -> dict[str, Column]:
    """Extract ``site`` and ``vintage`` from a URL; both are null unless it matches the template."""
    prefix, *suffix_parts = (
        re.escape(part) for part in template.split(LABEL_PLACEHOLDER)
    )
    suffix = r"\k<label>".join(suffix_parts)
    pattern = rf"(?s)\A(.*/){prefix}(?<label>{LABEL_PATTERN}){suffix}\z"
    return {
        name: nullif(regexp_extract(url, pattern, group), lit(""))
        for group, name in enumerate(["site", "vintage"], start=1)
    }
