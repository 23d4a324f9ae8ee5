"""The five billing indicators.

Bills are first aggregated into *totals*: the indicators with amounts in whole cents, which can be
added and subtracted exactly. Partial aggregation runs before the shuffle, so even a hot key with
a third of all bills shuffles only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN, PAID, UNPAID
from payrank.functions.numbers import to_cents
from payrank.functions.text import equals_nfc


@dataclass(frozen=True)
class Indicator:
    """A customer metric. Its name is the suffix of every column derived from it."""

    name: str
    higher_is_better: bool

    @property
    def column(self) -> str:
        return f"num_{self.name}"

    @property
    def points(self) -> str:
        return f"num_pontos_{self.name}"

    @property
    def tier(self) -> str:
        return f"nm_segmentacao_{self.name}"

    @property
    def target(self) -> str:
        return f"num_alvo_{self.name}"


# Bill count, paid bill count, paid amount, unpaid bill count and unpaid amount.
INDICATORS = (
    Indicator("transacoes", higher_is_better=True),
    Indicator("transacoes_paga", higher_is_better=True),
    Indicator("valor_pago", higher_is_better=True),
    Indicator("transacoes_nao_paga", higher_is_better=False),
    Indicator("valor_nao_pago", higher_is_better=False),
)
INDICATOR_COLUMNS = [indicator.column for indicator in INDICATORS]
POINT_COLUMNS = [indicator.points for indicator in INDICATORS]
TIER_COLUMNS = [indicator.tier for indicator in INDICATORS]
INDICATOR_DDL = """
    num_transacoes bigint, num_transacoes_paga bigint, num_valor_pago double,
    num_transacoes_nao_paga bigint, num_valor_nao_pago double"""

# Multiples of this many cents (about 11 billion currency units) are summed separately as `excess`.
# A huge mistyped amount then causes no precision loss for other bills and can be reversed exactly.
EXCESS_UNIT = 2**40

# SQL aggregate for each total, evaluated over classified bills.
TOTAL_EXPRS = {
    "num_transacoes": "count(*)",
    "num_transacoes_paga": "count_if(is_paid)",
    "paid_cents": "sum(IF(is_paid, cents, 0))",
    "paid_excess": "sum(IF(is_paid, excess, 0))",
    "num_transacoes_nao_paga": "count_if(is_unpaid)",
    "unpaid_cents": "sum(IF(is_unpaid, cents, 0))",
    "unpaid_excess": "sum(IF(is_unpaid, excess, 0))",
}
TOTALS_DDL = """
    num_transacoes bigint, num_transacoes_paga bigint, paid_cents double, paid_excess double,
    num_transacoes_nao_paga bigint, unpaid_cents double, unpaid_excess double"""

_AMOUNT_EXPRS = {
    "paid_cents": "(paid_cents + paid_excess) / 100 AS num_valor_pago",
    "unpaid_cents": "(unpaid_cents + unpaid_excess) / 100 AS num_valor_nao_pago",
}


def classify_bills(bills: DataFrame) -> DataFrame:
    """Add `is_paid`, `is_unpaid`, `has_amount`, and the amount (or 0) as `cents` plus `excess`."""
    classified = bills.withColumns(
        {
            "is_paid": equals_nfc("nm_status_cobranca", PAID),
            "is_unpaid": equals_nfc("nm_status_cobranca", UNPAID),
            "all_cents": to_cents("num_valor_cobranca"),
        }
    )
    excess_expr = f"rint(coalesce(all_cents, 0) / {EXCESS_UNIT}) * {EXCESS_UNIT}"
    return classified.selectExpr(
        "* EXCEPT (all_cents)",
        "all_cents IS NOT NULL AS has_amount",
        f"coalesce(all_cents, 0) - {excess_expr} AS cents",
        f"{excess_expr} AS excess",
    )


def aggregate_bills(
    bills: DataFrame,
    keys: Sequence[Column | str] = (DOCUMENT_COLUMN,),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the totals and any `also` aggregates per key. Supports streaming DataFrames."""
    total_aggregates = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in TOTAL_EXPRS.items()
    ]
    return classify_bills(bills).groupBy(*keys).agg(*total_aggregates, *also)


def unpaid_amount() -> Column:
    """Return the unpaid amount indicator as a standalone aggregate over classified bills."""
    total_expr = f"{TOTAL_EXPRS['unpaid_cents']} + {TOTAL_EXPRS['unpaid_excess']}"
    return F.expr(f"({total_expr}) / 100 AS num_valor_nao_pago")


def merge_totals(
    totals: DataFrame,
    keys: Sequence[str] = (DOCUMENT_COLUMN,),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum partial totals by key."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in TOTAL_EXPRS]
    return totals.groupBy(*keys).agg(*sums, *also)


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the totals so that they cancel the originals when merged."""
    return totals.withColumns({name: F.expr(f"-{name}") for name in TOTAL_EXPRS})


def to_indicators(totals: DataFrame) -> DataFrame:
    """Convert totals in cents to currency amounts, leaving all other columns in place."""
    columns = [
        column for column in totals.columns if not column.endswith("paid_excess")
    ]
    return totals.selectExpr(*(_AMOUNT_EXPRS.get(column, column) for column in columns))


def compute_indicators(bills: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Compute the five indicators per document. Missing statuses and amounts contribute nothing."""
    return to_indicators(aggregate_bills(bills, also=also))


def compute_indicators_strict(bills: DataFrame) -> DataFrame:
    """Compute the five indicators per document, nulling any that a missing value could affect."""
    missing_value_flags = [
        F.expr("count_if(nm_status_cobranca IS NULL) > 0 AS no_status"),
        F.expr("count_if(is_paid AND NOT has_amount) > 0 AS no_paid_amount"),
        F.expr("count_if(is_unpaid AND NOT has_amount) > 0 AS no_unpaid_amount"),
    ]
    return compute_indicators(bills, also=missing_value_flags).selectExpr(
        DOCUMENT_COLUMN,
        "num_transacoes",
        "IF(no_status, NULL, num_transacoes_paga) AS num_transacoes_paga",
        "IF(no_status OR no_paid_amount, NULL, num_valor_pago) AS num_valor_pago",
        "IF(no_status, NULL, num_transacoes_nao_paga) AS num_transacoes_nao_paga",
        "IF(no_status OR no_unpaid_amount, NULL, num_valor_nao_pago) AS num_valor_nao_pago",
    )


def filter_registered(per_document: DataFrame, persons: DataFrame) -> DataFrame:
    """Keep the aggregated rows whose document is in `persons`, which may contain duplicates."""
    return per_document.join(
        persons.select(DOCUMENT_COLUMN).distinct(), DOCUMENT_COLUMN
    )
