"""Loading delivered feeds into the detail tables and the sources.

Each load parses its feed's files (:mod:`saldo.sources.feeds`), sets the
rejected lines aside as a quarantine and merges the accepted lines into the
target: upsert on the table key (last line wins), full refresh from the
newest delivery, plain append or insert-if-absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.merge import append_new_dates, upsert
from saldo.sources import feeds as FD
from saldo.sources.tables import conform


@dataclass
class LoadResult:
    """The table after the load, the quarantined lines, the data lines the
    load applied and, for appends, the added rows alone."""

    table: DataFrame
    rejected: DataFrame
    lines: DataFrame
    added: DataFrame | None = None


def upsert_lines(parsed: DataFrame, spec: FD.FeedSpec, target: DataFrame) -> DataFrame:
    """``target`` with the accepted ones of the parsed lines upserted on its key."""
    return upsert(conform(target, spec.table), FD.accepted(parsed, spec), spec.table.key, FD.ORDER_COLUMNS, spec.table.names)


def upsert_feed(feed_lines: DataFrame, spec: FD.FeedSpec, target: DataFrame) -> LoadResult:
    """Parse, validate and upsert every file of the feed into ``target``."""
    parsed = FD.parse_feed(feed_lines, spec)
    return LoadResult(upsert_lines(parsed, spec, target), FD.rejected(parsed), parsed)


def newest_delivery(feed_lines: DataFrame, spec: FD.FeedSpec) -> DataFrame:
    """Lines of the feed's files delivered on the latest delivery day."""
    files = FD.feed_files(feed_lines, spec)
    day = F.to_date("delivered_at")
    latest = files.agg(F.max(day).alias("_latest"))
    return files.join(F.broadcast(latest), day == F.col("_latest")).drop("_latest")


def refresh_postings(feed_lines: DataFrame) -> LoadResult:
    """Postings become the accepted lines of the newest delivery day's files;
    repeated lines stay separate postings, and a header-only newest delivery
    empties the table."""
    parsed = FD.parse_feed(newest_delivery(feed_lines, FD.POSTING_FEED), FD.POSTING_FEED)
    table = FD.accepted(parsed, FD.POSTING_FEED).select(*FD.POSTING_FEED.table.names)
    return LoadResult(table, FD.rejected(parsed), parsed)


def append_feed(feed_lines: DataFrame, spec: FD.FeedSpec, target: DataFrame) -> LoadResult:
    """Append every accepted feed line by column name, with no duplicate check."""
    parsed = FD.parse_feed(feed_lines, spec)
    rows = FD.accepted(parsed, spec).select(*spec.table.names)
    return LoadResult(conform(target, spec.table).unionByName(rows), FD.rejected(parsed), parsed, rows)


def append_feed_new_dates(feed_lines: DataFrame, spec: FD.FeedSpec, target: DataFrame, date_col: str) -> LoadResult:
    """Append accepted feed lines whose ``date_col`` the target lacks."""
    parsed = FD.parse_feed(feed_lines, spec)
    rows = FD.accepted(parsed, spec).select(*spec.table.names)
    target = conform(target, spec.table)
    added = append_new_dates(target, rows, date_col)
    return LoadResult(target.unionByName(added), FD.rejected(parsed), parsed, added)


def quarantine(feed_lines: DataFrame, specs=FD.DETAIL_FEEDS) -> DataFrame:
    """Every rejected line of the given feeds (all files), with its reason."""
    out = None
    for spec in specs:
        r = FD.rejected(FD.parse_feed(feed_lines, spec))
        out = r if out is None else out.unionByName(r)
    return out


def checked_files(lines: DataFrame, faults: DataFrame, whole_days: bool) -> DataFrame:
    """Every file of ``lines`` with whether it is ``refused``: because it holds one of
    the ``faults`` or, with ``whole_days``, because another file of its day does."""
    files = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    bad = faults.select("file_name").distinct().withColumn("_bad", F.lit(True))
    files = files.join(bad, "file_name", "left").withColumn("refused", F.coalesce("_bad", F.lit(False))).drop("_bad")
    if whole_days:  # a file is one row here, so a day has few
        files = files.withColumn("refused", F.max("refused").over(Window.partitionBy(F.to_date("delivered_at"))))
    return files


def infer_column_types(df: DataFrame, columns: list[str], date_format: str = "yyyy-MM-dd") -> dict[str, str]:
    """Pick a type per text column from its values, as a CSV reader with
    schema inference does: int, bigint, decimal, date, else string.

    One aggregate pass over the data; only a handful of flags reach the
    driver.
    """
    candidates = ["int", "bigint", "double", "date"]
    checks = []
    for c in columns:
        checks.append(F.max(F.col(c).isNotNull().cast("int")).alias(f"{c}__any"))
        for t in candidates:
            parsed = F.try_to_date(F.col(c), date_format) if t == "date" else F.col(c).try_cast(t)
            ok = F.col(c).isNull() | parsed.isNotNull()
            checks.append(F.min(ok.cast("int")).alias(f"{c}__{t}"))
    flags = df.agg(*checks).first()
    types = {}
    for c in columns:
        if not flags[f"{c}__any"]:
            types[c] = "string"  # no values to infer from
        else:
            types[c] = next((t for t in candidates if flags[f"{c}__{t}"] == 1), "string")
    return types


# DuckDB statements for the balance feed: lines split on ';' (this feed holds
# no quoted fields), fields matched to each file's header by name, day-first
# dates, rejected lines left out, the last accepted line per key upserted.
_BALANCE_FEED_CTES = """bl AS (
    SELECT file_name, delivered_at, line_no, string_split(decode(line), ';') AS f
    FROM feed_lines WHERE file_name LIKE 'ft_balance_f/%'
), bh AS (
    SELECT file_name, list_transform(f, lambda x: lower(trim(x))) AS hd FROM bl WHERE line_no = 1
), br AS (
    SELECT l.file_name, l.delivered_at, l.line_no, len(l.f) = len(h.hd) AS shape_ok,
           NULLIF(NULLIF(l.f[list_position(h.hd, 'on_date')], ''), 'NA') AS s_on_date,
           NULLIF(NULLIF(l.f[list_position(h.hd, 'account_rk')], ''), 'NA') AS s_account_rk,
           NULLIF(NULLIF(l.f[list_position(h.hd, 'currency_rk')], ''), 'NA') AS s_currency_rk,
           NULLIF(NULLIF(l.f[list_position(h.hd, 'balance_out')], ''), 'NA') AS s_balance_out
    FROM bl l JOIN bh h ON h.file_name = l.file_name WHERE l.line_no > 1
), typed AS (
    SELECT *, CAST(try_strptime(s_on_date, '%d.%m.%Y') AS DATE) AS on_date,
           TRY_CAST(s_account_rk AS BIGINT) AS account_rk, TRY_CAST(s_currency_rk AS BIGINT) AS currency_rk,
           TRY_CAST(s_balance_out AS DECIMAL(23,8)) AS balance_out
    FROM br
)"""

CSV_SCAN_TYPED_SQL = (
    "WITH "
    + _BALANCE_FEED_CTES
    + """
SELECT file_name, line_no, on_date, account_rk, currency_rk, balance_out FROM typed
"""
)

LOAD_BALANCES_SQL = (
    "WITH "
    + _BALANCE_FEED_CTES
    + """, ok AS (
    SELECT * FROM typed
    WHERE shape_ok AND on_date IS NOT NULL AND account_rk IS NOT NULL
      AND (s_currency_rk IS NULL OR currency_rk IS NOT NULL)
      AND (s_balance_out IS NULL OR balance_out IS NOT NULL)
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY on_date, account_rk
                                     ORDER BY delivered_at DESC, file_name DESC, line_no DESC) AS rn
        FROM ok
    ) WHERE rn = 1
)
SELECT on_date, account_rk, currency_rk, balance_out FROM last
UNION ALL
SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out FROM opening_balances b
WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.on_date = b.on_date AND last.account_rk = b.account_rk)
"""
)


# One field of a ';' line, quoted or not (the same rule as the Spark parser).
_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^;"]*)'


def _feed_checked_ctes(prefix: str, columns: list[tuple[str, str]], required: list[str], max_length: dict, date_format: str) -> str:
    """DuckDB CTEs parsing a ';' feed: fields found by a regular expression
    (quoted fields may hold ';' and doubled quotes), matched to each file's
    header by name, typed, and given a rejection reason (``fq``)."""

    def typed(c: str, t: str) -> str:
        if t == "date":
            return f"CAST(try_strptime(s_{c}, '{date_format}') AS DATE) AS {c}"
        if t == "string":
            return f"s_{c} AS {c}"
        return f"TRY_CAST(s_{c} AS {t}) AS {c}"

    raw = ",\n           ".join(f"NULLIF(NULLIF(l.f[list_position(h.hd, '{c}')], ''), 'NA') AS s_{c}" for c, _ in columns)
    bad = " OR ".join(f"(s_{c} IS NOT NULL AND {c} IS NULL)" for c, _ in columns)
    missing = " OR ".join(f"{c} IS NULL" for c in required) or "FALSE"
    too_long = " OR ".join(f"COALESCE(length(s_{c}) > {n}, FALSE)" for c, n in max_length.items()) or "FALSE"
    return f"""fl AS (
    SELECT file_name, delivered_at, line_no, ';' || decode(line) AS txt
    FROM feed_lines WHERE file_name LIKE '{prefix}/%'
), fs AS (
    SELECT file_name, delivered_at, line_no,
           list_transform(regexp_extract_all(txt, ';{_FIELD_PATTERN}', 1),
                          lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         ELSE x END) AS f,
           regexp_full_match(txt, '(?:;{_FIELD_PATTERN})+') AS well_formed
    FROM fl
), fh AS (
    SELECT file_name, list_transform(f, lambda x: lower(trim(x))) AS hd FROM fs WHERE line_no = 1
), fr AS (
    SELECT l.file_name, l.delivered_at, l.line_no, l.well_formed AND len(l.f) = len(h.hd) AS shape_ok,
           {raw}
    FROM fs l JOIN fh h ON h.file_name = l.file_name WHERE l.line_no > 1
), ft AS (
    SELECT *, {", ".join(typed(c, t) for c, t in columns)} FROM fr
), fq AS (
    SELECT *, CASE WHEN NOT shape_ok OR {bad} THEN 'bad_value'
                   WHEN {missing} THEN 'missing_required'
                   WHEN {too_long} THEN 'too_long' END AS reason
    FROM ft
)"""


def _upsert_sql(spec: FD.FeedSpec, date_format: str, empty_target: bool = False) -> str:
    t = spec.table
    cols = ", ".join(t.names)
    key_part = ", ".join(t.key)
    key_match = " AND ".join(f"last.{k} = x.{k}" for k in t.key)
    return (
        "WITH "
        + _feed_checked_ctes(spec.prefix, list(t.columns), list(t.required), dict(t.max_length), date_format)
        + f""", last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {key_part}
                                     ORDER BY delivered_at DESC, file_name DESC, line_no DESC) AS rn
        FROM fq WHERE reason IS NULL
    ) WHERE rn = 1
)
SELECT {cols} FROM last
"""
        + (
            ""
            if empty_target
            else f"""UNION ALL
SELECT {", ".join("x." + c for c in t.names)} FROM {t.name} x WHERE NOT EXISTS (SELECT 1 FROM last WHERE {key_match})
"""
        )
    )


# DuckDB statements for the account and rate loads (upsert on the key, last
# accepted line wins) and for the posting refresh from the newest delivery day.
LOAD_ACCOUNTS_SQL = _upsert_sql(FD.ACCOUNT_FEED, "%Y-%m-%d")
LOAD_EXCHANGE_RATES_SQL = _upsert_sql(FD.RATE_FEED, "%Y-%m-%d")
LOAD_LEDGER_ACCOUNTS_SQL = _upsert_sql(FD.LEDGER_FEED, "%Y-%m-%d")
LOAD_CURRENCIES_SQL = _upsert_sql(FD.CURRENCY_FEED, "%Y-%m-%d", empty_target=True)
LOAD_POSTINGS_SQL = (
    "WITH "
    + _feed_checked_ctes(
        FD.POSTING_FEED.prefix, list(FD.POSTING_FEED.table.columns), list(FD.POSTING_FEED.table.required), {}, "%d-%m-%Y"
    )
    + """, newest AS (
    SELECT max(CAST(delivered_at AS DATE)) AS d FROM feed_lines WHERE file_name LIKE 'ft_posting_f/%'
)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
FROM fq, newest WHERE reason IS NULL AND CAST(delivered_at AS DATE) = newest.d
"""
)

# DuckDB statement for delivered_feed_replay: every accepted line of every delivery.
DELIVERED_POSTINGS_SQL = (
    LOAD_POSTINGS_SQL[: LOAD_POSTINGS_SQL.index(", newest AS")]
    + """
SELECT file_name, line_no, oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM fq WHERE reason IS NULL
"""
)


POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]


def posting_feed_drift(postings: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Postings that differ between the postings table and its newest
    delivered feed, as a multiset: one row per distinct posting whose number
    of copies differs, with the side holding the surplus and its size.

    Both sides are reduced to counts per distinct posting (partial
    aggregation absorbs heavily repeated rows) before one null-safe full
    outer join.
    """
    feed = refresh_postings(feed_lines).table
    t = postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("_t"))
    f = feed.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("_f")).select(
        *[F.col(c).alias(f"f_{c}") for c in POSTING_COLUMNS], "_f"
    )
    cond = None
    for c in POSTING_COLUMNS:
        e = t[c].eqNullSafe(f[f"f_{c}"])
        cond = e if cond is None else cond & e
    both = t.join(f, cond, "full")
    diff = F.coalesce("_t", F.lit(0)) - F.coalesce("_f", F.lit(0))
    return both.where(diff != 0).select(
        F.when(diff > 0, F.lit("table_only")).otherwise(F.lit("feed_only")).alias("side"),
        *[F.coalesce(F.col(c), F.col(f"f_{c}")).alias(c) for c in POSTING_COLUMNS],
        F.abs(diff).alias("copies"),
    )


# DuckDB statement for posting_feed_drift, built on the posting load statement.
POSTING_FEED_DRIFT_SQL = (
    "WITH feed AS ("
    + LOAD_POSTINGS_SQL
    + """), t AS (
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS n
    FROM postings GROUP BY ALL
), f AS (
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS n
    FROM feed GROUP BY ALL
)
SELECT CASE WHEN COALESCE(t.n, 0) > COALESCE(f.n, 0) THEN 'table_only' ELSE 'feed_only' END AS side,
       COALESCE(t.oper_date, f.oper_date) AS oper_date,
       COALESCE(t.credit_account_rk, f.credit_account_rk) AS credit_account_rk,
       COALESCE(t.debet_account_rk, f.debet_account_rk) AS debet_account_rk,
       COALESCE(t.credit_amount, f.credit_amount) AS credit_amount,
       COALESCE(t.debet_amount, f.debet_amount) AS debet_amount,
       abs(COALESCE(t.n, 0) - COALESCE(f.n, 0)) AS copies
FROM t FULL OUTER JOIN f
  ON t.oper_date IS NOT DISTINCT FROM f.oper_date
 AND t.credit_account_rk IS NOT DISTINCT FROM f.credit_account_rk
 AND t.debet_account_rk IS NOT DISTINCT FROM f.debet_account_rk
 AND t.credit_amount IS NOT DISTINCT FROM f.credit_amount
 AND t.debet_amount IS NOT DISTINCT FROM f.debet_amount
WHERE COALESCE(t.n, 0) <> COALESCE(f.n, 0)
"""
)


# DuckDB statement for feed_quarantine: every rejected line of the six detail
# feeds, each feed parsed by the statement above with its date format.
FEED_QUARANTINE_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (WITH "
    + _feed_checked_ctes(spec.prefix, list(spec.table.columns), list(spec.table.required), dict(spec.table.max_length), fmt)
    + "\nSELECT file_name, line_no, reason FROM fq WHERE reason IS NOT NULL)"
    for spec, fmt in (
        (FD.BALANCE_FEED, "%d.%m.%Y"),
        (FD.POSTING_FEED, "%d-%m-%Y"),
        (FD.ACCOUNT_FEED, "%Y-%m-%d"),
        (FD.CURRENCY_FEED, "%Y-%m-%d"),
        (FD.RATE_FEED, "%Y-%m-%d"),
        (FD.LEDGER_FEED, "%Y-%m-%d"),
    )
)
