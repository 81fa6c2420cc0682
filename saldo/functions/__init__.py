"""Column expressions shared by the plans: money arithmetic, sides, dates."""

from saldo.functions.columns import (
    ASSET_SIDE,
    DOMESTIC_CODES,
    LIABILITY_SIDE,
    MONEY,
    RATE,
    currency_class,
    ledger_prefix,
    money,
    signed_movement,
    to_rub,
)
