"""Table definitions: column order and types, keys, required columns and
declared text lengths of the detail layer, sources and marts."""

from __future__ import annotations

from dataclasses import dataclass, field

MONEY_T = "decimal(23,8)"
RATE_T = "decimal(14,8)"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


POSTINGS = TableSpec(
    "postings",
    (
        ("oper_date", "date"),
        ("credit_account_rk", "bigint"),
        ("debet_account_rk", "bigint"),
        ("credit_amount", MONEY_T),
        ("debet_amount", MONEY_T),
    ),
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
)

ACCOUNTS = TableSpec(
    "accounts",
    (
        ("data_actual_date", "date"),
        ("data_actual_end_date", "date"),
        ("account_rk", "bigint"),
        ("account_number", "string"),
        ("char_type", "string"),
        ("currency_rk", "bigint"),
        ("currency_code", "string"),
    ),
    key=("data_actual_date", "account_rk"),
    required=(
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ),
    max_length={"account_number": 20, "char_type": 1, "currency_code": 3},
)

OPENING_BALANCES = TableSpec(
    "opening_balances",
    (("on_date", "date"), ("account_rk", "bigint"), ("currency_rk", "bigint"), ("balance_out", MONEY_T)),
    key=("on_date", "account_rk"),
    required=("on_date", "account_rk"),
)

EXCHANGE_RATES = TableSpec(
    "exchange_rates",
    (
        ("data_actual_date", "date"),
        ("data_actual_end_date", "date"),
        ("currency_rk", "bigint"),
        ("reduced_cource", RATE_T),
        ("code_iso_num", "string"),
    ),
    key=("data_actual_date", "currency_rk"),
    required=("data_actual_date", "currency_rk"),
    max_length={"code_iso_num": 3},
)

CURRENCIES = TableSpec(
    "currencies",
    (
        ("currency_rk", "bigint"),
        ("data_actual_date", "date"),
        ("data_actual_end_date", "date"),
        ("currency_code", "string"),
        ("code_iso_char", "string"),
    ),
    key=("currency_rk", "data_actual_date"),
    required=("currency_rk", "data_actual_date"),
    max_length={"currency_code": 3, "code_iso_char": 3},
)

LEDGER_ACCOUNTS = TableSpec(
    "ledger_accounts",
    (
        ("chapter", "string"),
        ("chapter_name", "string"),
        ("section_number", "int"),
        ("section_name", "string"),
        ("subsection_name", "string"),
        ("ledger1_account", "int"),
        ("ledger1_account_name", "string"),
        ("ledger_account", "int"),
        ("ledger_account_name", "string"),
        ("characteristic", "string"),
        ("start_date", "date"),
        ("end_date", "date"),
    ),
    key=("ledger_account", "start_date"),
    required=("ledger_account", "start_date"),
    max_length={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
    },
)

DEAL_VERSIONS = TableSpec(
    "deal_versions",
    (
        ("deal_rk", "bigint"),
        ("deal_num", "string"),
        ("deal_name", "string"),
        ("deal_sum", MONEY_T),
        ("client_rk", "bigint"),
        ("account_rk", "bigint"),
        ("agreement_rk", "bigint"),
        ("deal_start_date", "date"),
        ("department_rk", "bigint"),
        ("product_rk", "bigint"),
        ("deal_type_cd", "string"),
        ("effective_from_date", "date"),
        ("effective_to_date", "date"),
    ),
)

LOAN_HOLIDAYS = TableSpec(
    "loan_holidays",
    (
        ("deal_rk", "bigint"),
        ("loan_holiday_type_cd", "string"),
        ("loan_holiday_start_date", "date"),
        ("loan_holiday_finish_date", "date"),
        ("loan_holiday_fact_finish_date", "date"),
        ("loan_holiday_finish_flg", "boolean"),
        ("loan_holiday_last_possible_date", "date"),
        ("effective_from_date", "date"),
        ("effective_to_date", "date"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        ("product_rk", "bigint"),
        ("product_name", "string"),
        ("effective_from_date", "date"),
        ("effective_to_date", "date"),
    ),
)

CLIENT_VERSIONS = TableSpec(
    "client_versions",
    (
        ("client_rk", "bigint"),
        ("effective_from_date", "date"),
        ("effective_to_date", "date"),
        ("client_name", "string"),
        ("client_type_cd", "string"),
        ("region_cd", "string"),
    ),
    key=("client_rk", "effective_from_date"),
)

ACCOUNT_DAYS = TableSpec(
    "account_days",
    (
        ("account_rk", "bigint"),
        ("effective_date", "date"),
        ("account_in_sum", MONEY_T),
        ("account_out_sum", MONEY_T),
    ),
)

BRANCH_ACCOUNTS = TableSpec(
    "branch_accounts",
    (("account_rk", "bigint"), ("department_rk", "bigint"), ("currency_cd", "string")),
    key=("account_rk",),
)

DICT_CURRENCY = TableSpec(
    "dict_currency",
    (
        ("currency_cd", "string"),
        ("currency_name", "string"),
        ("effective_from_date", "date"),
        ("effective_to_date", "date"),
    ),
)

FEED_LINES = TableSpec(
    "feed_lines",
    (("file_name", "string"), ("delivered_at", "timestamp"), ("line_no", "int"), ("line", "binary")),
    key=("file_name", "line_no"),
)

TURNOVER_MART = TableSpec(
    "account_turnover",
    (
        ("on_date", "date"),
        ("account_rk", "bigint"),
        ("credit_amount", MONEY_T),
        ("credit_amount_rub", MONEY_T),
        ("debet_amount", MONEY_T),
        ("debet_amount_rub", MONEY_T),
    ),
)

BALANCE_MART = TableSpec(
    "account_balance",
    (("on_date", "date"), ("account_rk", "bigint"), ("balance_out", MONEY_T), ("balance_out_rub", MONEY_T)),
)

DETAIL_TABLES = {
    t.name: t
    for t in (POSTINGS, ACCOUNTS, OPENING_BALANCES, EXCHANGE_RATES, CURRENCIES, LEDGER_ACCOUNTS)
}

SOURCE_TABLES = {
    t.name: t
    for t in (
        POSTINGS,
        ACCOUNTS,
        OPENING_BALANCES,
        EXCHANGE_RATES,
        LEDGER_ACCOUNTS,
        FEED_LINES,
        DEAL_VERSIONS,
        LOAN_HOLIDAYS,
        PRODUCTS,
        CLIENT_VERSIONS,
        ACCOUNT_DAYS,
        BRANCH_ACCOUNTS,
    )
}
