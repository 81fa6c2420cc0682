"""Feed jobs: the six detail-layer loads, the source appends, the scans and
the nightly load that runs them all."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs.common import current_table, ordered, setup
from saldo.operators.storage import Warehouse
from saldo.plans import loads as LD
from saldo.plans.marts import DICTIONARY_COLUMNS, currency_dictionary
from saldo.plans.runlog import RunLog
from saldo.schemas import TableSpec
from saldo.sources import feeds as FD
from saldo.sources.tables import conform

# Per feed: the source table, the warehouse table its load writes and the date
# that partitions it.  Rates, currencies and the ledger chart are small.
DETAIL_TARGETS = {
    "ft_balance_f": ("opening_balances", "ds/opening_balances", "on_date"),
    "ft_posting_f": ("postings", "ds/postings", None),
    "md_account_d": ("accounts", "ds/accounts", "data_actual_date"),
    "md_currency_d": ("currencies", "ds/currencies", None),
    "md_exchange_rate_d": ("exchange_rates", "ds/exchange_rates", None),
    "md_ledger_account_s": ("ledger_accounts", "ds/ledger_accounts", None),
}


def load_detail(t, wh: Warehouse, spec: FD.FeedSpec, feed_lines: DataFrame, most_rejected: int | None = None) -> LD.LoadResult:
    """Parse a feed once, write its quarantine and load its table.

    Rejected lines are counted while the lines are parsed.  More than
    ``most_rejected`` stop the load before its table is touched.
    """
    source_name, table, date_col = DETAIL_TARGETS[spec.prefix]
    if spec is FD.POSTING_FEED:
        feed_lines = LD.newest_delivery(feed_lines, spec)
    limits = None if most_rejected is None else {"rejected": (F.col("reason").isNotNull(), most_rejected)}
    parsed = wh.write(FD.parse_feed(feed_lines, spec), f"parsed/{spec.prefix}", limits=limits)
    rejected = wh.write(FD.rejected(parsed), f"logs/quarantine/{spec.prefix}")
    if spec is FD.POSTING_FEED:
        loaded = wh.write(FD.accepted(parsed, spec).select(*spec.table.names), table)
    elif spec is FD.CURRENCY_FEED:
        # The currency table starts empty and is filled from its feed alone.
        loaded = upsert_table(wh, parsed, spec, table, wh.spark.createDataFrame([], spec.table.ddl))
    else:
        loaded = upsert_table(wh, parsed, spec, table, t.read(source_name), date_col)
    return LD.LoadResult(ordered(loaded, spec.table.names), rejected, parsed)


def upsert_table(
    wh: Warehouse, parsed: DataFrame, spec: FD.FeedSpec, table: str, source: DataFrame, date_col: str | None = None
) -> DataFrame:
    """Upsert parsed lines into a warehouse table, which starts from ``source``.

    A table partitioned by ``date_col`` keeps the files of all dates that no
    accepted line has.  The list of dates is bounded by the calendar.
    """
    current = wh.read(table)
    if current is None:
        return wh.write(LD.upsert_lines(parsed, spec, source), table, date_col)
    if date_col is None:
        return wh.write(LD.upsert_lines(parsed, spec, current), table)
    days = [r[0] for r in FD.accepted(parsed, spec).select(date_col).distinct().collect()]
    touched = current.where(F.col(date_col).isin(days))
    wh.replace_days(LD.upsert_lines(parsed, spec, touched), table, date_col, days)
    return wh.read(table)


def _load_job(name: str, spec: FD.FeedSpec, spark, source_dir, warehouse, most_rejected=None) -> DataFrame:
    t, wh, log = setup(spark, source_dir, name, warehouse)
    with log.run(name, spec.prefix):
        result = load_detail(t, wh, spec, t.feed_lines, most_rejected)
    return result.table


def load_balances(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, most_rejected: int | None = None
) -> DataFrame:
    """Upsert the balance snapshot feed into opening balances on (on_date, account_rk)."""
    return _load_job("load_balances", FD.BALANCE_FEED, spark, source_dir, warehouse, most_rejected)


def load_postings(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, most_rejected: int | None = None
) -> DataFrame:
    """Replace all postings with the newest delivered posting feed."""
    return _load_job("load_postings", FD.POSTING_FEED, spark, source_dir, warehouse, most_rejected)


def load_accounts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, most_rejected: int | None = None
) -> DataFrame:
    """Upsert the account feed into account versions on (data_actual_date, account_rk)."""
    return _load_job("load_accounts", FD.ACCOUNT_FEED, spark, source_dir, warehouse, most_rejected)


def load_currencies(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, most_rejected: int | None = None
) -> DataFrame:
    """Load the cp1252 currency feed into the currency table by upsert."""
    return _load_job("load_currencies", FD.CURRENCY_FEED, spark, source_dir, warehouse, most_rejected)


def load_exchange_rates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, most_rejected: int | None = None
) -> DataFrame:
    """Upsert the exchange rate feed on (data_actual_date, currency_rk)."""
    return _load_job("load_exchange_rates", FD.RATE_FEED, spark, source_dir, warehouse, most_rejected)


def load_ledger_accounts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, most_rejected: int | None = None
) -> DataFrame:
    """Upsert the ledger chart feed on (ledger_account, start_date)."""
    return _load_job("load_ledger_accounts", FD.LEDGER_FEED, spark, source_dir, warehouse, most_rejected)


def nightly_feed_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The nightly load: the six detail feeds into their tables side by side,
    each load independent (one failing does not stop the others) and logged.

    Returns one row per target with the data lines the load applied, the
    lines it rejected and the target's rows afterwards.
    """
    t, wh, log = setup(spark, source_dir, "nightly_feed_load", warehouse)

    def load(spec: FD.FeedSpec) -> tuple:
        result = load_detail(t, wh, spec, t.feed_lines)
        return result.lines.count(), result.rejected.count(), result.table.count()

    summary = side_by_side(wh, log, "nightly_feed_load", load)
    schema = "target string, lines_read bigint, lines_rejected bigint, rows_after bigint"
    return spark.createDataFrame([(target, *(counts or (None,) * 3)) for target, counts in summary.items()], schema)


def side_by_side(wh: Warehouse, log: RunLog, job: str, load: Callable[[FD.FeedSpec], tuple]) -> dict[str, tuple | None]:
    """Run ``load`` for each detail feed at the same time: its result by target,
    None where it failed."""

    def run(spec: FD.FeedSpec) -> tuple | None:
        try:
            with log.run(f"{job}:{DETAIL_TARGETS[spec.prefix][0]}", spec.prefix):
                return load(spec)
        except Exception:  # the run log holds the error; the other loads go on
            return None

    with ThreadPoolExecutor(len(FD.DETAIL_FEEDS)) as pool:
        # Wrapped one by one, as each thread needs its own copy of Spark's job properties.
        loads = {DETAIL_TARGETS[spec.prefix][0]: pool.submit(inheritable_thread_target(wh.spark)(run), spec) for spec in FD.DETAIL_FEEDS}
        return {target: done.result() for target, done in loads.items()}


def all_or_nothing_feed_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The nightly load without damaged deliveries: a file with a rejected line is
    refused whole, before any of its lines reaches a table.  Posting files of one
    day stand or fall together, as together they replace all postings; without any
    the postings stay as they are.

    Returns one row per target with the files loaded and refused and the target's
    rows afterwards.  ``logs/refused_lines`` tells what was wrong.
    """
    name = "all_or_nothing_feed_load"
    t, wh, log = setup(spark, source_dir, name, warehouse)
    with log.run(f"{name}:check"):
        faults = wh.write(LD.quarantine(t.feed_lines), "logs/refused_lines")

    def load(spec: FD.FeedSpec) -> tuple:
        lines = FD.feed_files(t.feed_lines, spec)
        files = LD.checked_files(lines, faults, whole_days=spec is FD.POSTING_FEED)
        files = wh.write(files, f"logs/checked_files/{spec.prefix}")
        counts = files.agg(F.count(F.when(~F.col("refused"), 1)), F.count(F.when(F.col("refused"), 1))).first()
        if spec is FD.POSTING_FEED and not counts[0]:
            return *counts, current_table(wh, DETAIL_TARGETS[spec.prefix][1], t.postings).count()
        good = lines.join(files.where("not refused").select("file_name"), "file_name", "left_semi")
        return *counts, load_detail(t, wh, spec, good, most_rejected=0).table.count()

    summary = side_by_side(wh, log, name, load)
    schema = "target string, files_loaded bigint, files_refused bigint, rows_after bigint"
    return spark.createDataFrame([(target, *(counts or (None,) * 3)) for target, counts in summary.items()], schema)


def feed_quarantine(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every delivered detail-feed line the loads reject, with the reason."""
    t, wh, log = setup(spark, source_dir, "feed_quarantine", warehouse)
    with log.run("feed_quarantine"):
        staged = wh.write(LD.quarantine(t.feed_lines), "logs/quarantine/all")
    return ordered(staged, ["file_name", "line_no", "reason"])


def append_deal_feed(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the cp1251 deal feed to the deal source by column name."""
    t, wh, log = setup(spark, source_dir, "append_deal_feed", warehouse)
    with log.run("append_deal_feed"):
        table = append_deals(t, wh)
    return ordered(table, FD.DEAL_FEED.table.names)


def append_deals(t, wh: Warehouse) -> DataFrame:
    """Append the deal feed; returns the whole table."""
    deals = wh.start(t.deal_versions, "rd/deal_versions")
    wh.append(LD.append_feed(t.feed_lines, FD.DEAL_FEED, deals).added, "rd/deal_versions")
    return wh.read("rd/deal_versions")


def append_new_product_dates(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append product feed rows only for version start dates the product
    source lacks."""
    t, wh, log = setup(spark, source_dir, "append_new_product_dates", warehouse)
    with log.run("append_new_product_dates"):
        table = append_products(t, wh)
    return ordered(table, FD.PRODUCT_FEED.table.names)


def append_products(t, wh: Warehouse) -> DataFrame:
    """Append the product feed's new dates; returns the whole table."""
    products = wh.start(t.products, "rd/products")
    wh.append(LD.append_feed_new_dates(t.feed_lines, FD.PRODUCT_FEED, products, "effective_from_date").added, "rd/products")
    return wh.read("rd/products")


def append_new_currency_codes(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the currency dictionary from its files, topping it up with codes
    (compared as integers) that earlier files lack."""
    t, wh, log = setup(spark, source_dir, "append_new_currency_codes", warehouse)
    with log.run("append_new_currency_codes"):
        dictionary = top_up_dictionary(t, wh)
    return ordered(dictionary, DICTIONARY_COLUMNS)


def top_up_dictionary(t, wh: Warehouse) -> DataFrame:
    """Append the currency codes that the stored dictionary lacks; returns all of it."""
    wh.append(currency_dictionary(t.feed_lines, wh.read("dm/dict_currency")).select(*DICTIONARY_COLUMNS), "dm/dict_currency")
    return conform(wh.read("dm/dict_currency"), FD.DICT_CURRENCY_FEED.table)


def csv_scan_typed(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every balance feed line as typed columns, with file and line number;
    values that fail to parse are NULL, nothing is rejected or merged."""
    t = setup(spark, source_dir, "csv_scan_typed", warehouse)[0]
    parsed = FD.parse_feed(t.feed_lines, FD.BALANCE_FEED)
    return parsed.select("file_name", "line_no", *FD.BALANCE_FEED.table.names)


def csv_scan_inferred(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The comma-separated currency dictionary files with column types
    inferred from their values."""
    t = setup(spark, source_dir, "csv_scan_inferred", warehouse)[0]
    as_text = FD.FeedSpec("dict_currency", _all_text(FD.DICT_CURRENCY_FEED.table), ",", "UTF-8")
    parsed = FD.parse_feed(t.feed_lines, as_text)
    names = as_text.table.names
    types = LD.infer_column_types(parsed, names)
    cols = []
    for c in names:
        cols.append((F.try_to_date(c, "yyyy-MM-dd") if types[c] == "date" else F.col(c).try_cast(types[c])).alias(c))
    return parsed.select("file_name", *cols)


def csv_scan_encoded(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The cp1251 product feed, Cyrillic text decoded intact."""
    t = setup(spark, source_dir, "csv_scan_encoded", warehouse)[0]
    return FD.parse_feed(t.feed_lines, FD.PRODUCT_FEED).select(*FD.PRODUCT_FEED.table.names)


def _all_text(spec: TableSpec) -> TableSpec:
    return TableSpec(spec.name, tuple((c, "string") for c, _ in spec.columns))


def posting_feed_drift(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Postings that differ between the postings table and the newest
    delivered posting feed, with the side holding the surplus copies."""
    t = setup(spark, source_dir, "posting_feed_drift", warehouse)[0]
    return LD.posting_feed_drift(t.postings, t.feed_lines)
