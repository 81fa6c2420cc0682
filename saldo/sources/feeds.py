"""Delivered CSV feeds, parsed and validated on the cluster.

Feeds arrive as files; the warehouse keeps every delivered line in
``feed_lines`` (file name, delivery time, line number, raw bytes).  A feed
spec names the file prefix, separator, character set, date format and the
target columns.  Parsing is a narrow projection -- decode, split into fields,
match fields to the header by name, cast -- so it runs in the scan's tasks
with no shuffle except the one-row-per-file header lookup.

Parsing rules:

* line 1 of a file is its header; columns are matched by name, ignoring case
  and order; a column absent from the header is absent from the file;
* fields are separated by the feed's separator and may be quoted with ``"``
  (a doubled quote inside stands for one quote);
* an empty field or ``NA`` is NULL;
* a line is rejected with reason ``bad_value`` when it is not well-formed
  CSV, has the wrong number of fields or a field fails to parse; else
  ``missing_required`` when a required column is NULL; else ``too_long``
  when text exceeds its declared length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.schemas import (
    ACCOUNTS,
    CURRENCIES,
    DEAL_VERSIONS,
    DICT_CURRENCY,
    EXCHANGE_RATES,
    LEDGER_ACCOUNTS,
    OPENING_BALANCES,
    POSTINGS,
    PRODUCTS,
    TableSpec,
)

NULL_TOKENS = ("", "NA")
ORDER_COLUMNS = ["delivered_at", "file_name", "line_no"]


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's files are laid out and which table they load."""

    prefix: str
    table: TableSpec
    sep: str = ";"
    charset: str = "UTF-8"
    date_format: str = "yyyy-MM-dd"
    validate: bool = True

    @property
    def columns(self) -> list[tuple[str, str]]:
        return list(self.table.columns)


# The delivered feeds: file prefix, separator, character set and date format.
BALANCE_FEED = FeedSpec("ft_balance_f", OPENING_BALANCES, ";", "UTF-8", "d.M.yyyy")
POSTING_FEED = FeedSpec("ft_posting_f", POSTINGS, ";", "UTF-8", "d-M-yyyy")
ACCOUNT_FEED = FeedSpec("md_account_d", ACCOUNTS, ";", "UTF-8", "yyyy-MM-dd")
CURRENCY_FEED = FeedSpec("md_currency_d", CURRENCIES, ";", "windows-1252", "yyyy-MM-dd")
RATE_FEED = FeedSpec("md_exchange_rate_d", EXCHANGE_RATES, ";", "UTF-8", "yyyy-MM-dd")
LEDGER_FEED = FeedSpec("md_ledger_account_s", LEDGER_ACCOUNTS, ";", "UTF-8", "yyyy-MM-dd")
DEAL_FEED = FeedSpec("deal_info", DEAL_VERSIONS, ",", "windows-1251", "yyyy-MM-dd")
PRODUCT_FEED = FeedSpec("product_info", PRODUCTS, ",", "windows-1251", "yyyy-MM-dd")
DICT_CURRENCY_FEED = FeedSpec("dict_currency", DICT_CURRENCY, ",", "UTF-8", "yyyy-MM-dd")

DETAIL_FEEDS = [BALANCE_FEED, POSTING_FEED, ACCOUNT_FEED, CURRENCY_FEED, RATE_FEED, LEDGER_FEED]


def feed_files(feed_lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's lines: file names ``<prefix>/...``."""
    return feed_lines.where(F.col("file_name").startswith(spec.prefix + "/"))


def decode_line(line: Column, charset: str) -> Column:
    """Bytes to text; invalid UTF-8 becomes U+FFFD instead of failing, and a
    trailing carriage return is dropped."""
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        text = F.make_valid_utf8(line.cast("string"))
    else:
        text = F.decode(line, charset)
    return F.regexp_replace(text, "\r$", "")


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    # Possessive quantifiers: a long quoted field must not cost stack.
    return f'{s}("(?:[^"]++|"")*+"|[^{s}"]*+)'


def split_fields(text: Column, sep: str) -> tuple[Column, Column]:
    """(fields, well_formed): the line's fields unquoted, and whether the
    whole line is valid CSV.  Each field is found after a separator, so the
    line is prefixed with one."""
    prefixed = F.concat(F.lit(sep), text)
    pattern = _field_pattern(sep)
    raw = F.regexp_extract_all(prefixed, F.lit(pattern), 1)
    fields = F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"'), F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
        ).otherwise(x),
    )
    well_formed = prefixed.rlike(f"^(?:{pattern})++$")
    return fields, well_formed


def _typed(raw: Column, type_name: str, date_format: str) -> Column:
    if type_name == "date":
        return F.try_to_date(raw, date_format)
    if type_name == "string":
        return raw
    if type_name == "boolean":
        low = F.lower(F.trim(raw))
        return F.when(low.isin("true", "t", "1"), F.lit(True)).when(low.isin("false", "f", "0"), F.lit(False))
    return raw.try_cast(type_name)


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def parse_feed(feed_lines: DataFrame, spec: FeedSpec, null_tokens=NULL_TOKENS) -> DataFrame:
    """Typed rows of every data line of the feed's files.

    Returns ``file_name, delivered_at, line_no, <columns>, present_<column>,
    reason``: ``present_<column>`` tells whether the file's header has the
    column, ``reason`` is NULL for accepted lines.  Header-only files give no
    rows.
    """
    lines = feed_files(feed_lines, spec)
    text = decode_line(F.col("line"), spec.charset)
    fields, well_formed = split_fields(text, spec.sep)
    parsed = lines.select("file_name", "delivered_at", "line_no", fields.alias("_fields"), well_formed.alias("_ok"))
    headers = parsed.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"), F.transform("_fields", lambda x: F.lower(F.trim(x))).alias("_header")
    )
    # One header row per file: the lookup is as large as the number of files.
    data = parsed.where(F.col("line_no") > 1).join(headers, F.col("file_name") == F.col("_h_file")).drop("_h_file")
    cols, bad, missing, too_long = [], [], [], []
    for name, type_name in spec.columns:
        idx = F.array_position("_header", name)
        present = idx > 0
        raw = F.when(present, F.try_element_at("_fields", idx.cast("int")))
        raw = F.when(~raw.isin(*null_tokens), raw)
        value = _typed(raw, type_name, spec.date_format)
        cols.append(value.alias(name))
        cols.append(present.alias(f"present_{name}"))
        bad.append(raw.isNotNull() & value.isNull())
        if spec.charset != "UTF-8":  # a byte that the charset lacks
            bad.append(raw.contains("\ufffd"))
        if name in spec.table.required:
            missing.append(value.isNull())
        if name in spec.table.max_length:
            too_long.append(F.coalesce(F.length(raw) > spec.table.max_length[name], F.lit(False)))
    wrong_shape = ~F.col("_ok") | (F.size("_fields") != F.size("_header"))
    reason = (
        F.when(wrong_shape | _any(bad), F.lit("bad_value"))
        .when(_any(missing), F.lit("missing_required"))
        .when(_any(too_long), F.lit("too_long"))
    )
    if not spec.validate:
        reason = F.when(wrong_shape | _any(bad), F.lit("bad_value"))
    return data.select("file_name", "delivered_at", "line_no", *cols, reason.alias("reason"))


def accepted(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted lines with the target columns and their ordering columns."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with file, line number and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
