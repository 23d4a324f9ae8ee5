"""User-defined indicators loaded from a settings table.

Each definition compiles to one aggregate, so all of them are computed in one pass over the bills.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.text import equals_nfc
from payrank.operators.indicators import Indicator, classify_bills
from payrank.operators.scoring import SCORE, TOTAL, scale_total
from payrank.operators.small_tables import collect_bounded
from payrank.operators.tiers import fit_tiers

# SQL template per measure. `selected` is a FILTER clause; `age` is days from bill to run date.
MEASURE_TEMPLATES = {
    "count": "count(*) {selected}",
    "sum": "coalesce(sum(cents) {selected} + sum(excess) {selected}, 0) / 100",
    "mean": """try_divide(
        sum(cents) {selected} + sum(excess) {selected}, count_if(has_amount) {selected}) / 100""",
    "span": "max(age) {selected} - min(age) {selected}",
    "recency": "min(age) {selected}",
}


@dataclass(frozen=True)
class CustomIndicator(Indicator):
    """A measure over bills filtered by `status` and the last `days` days; None disables a filter.

    `title` is the user-supplied display name. It is only used as a value, never in a column name.
    """

    title: str
    measure: str
    status: str | None = None
    days: int | None = None


def read_custom_indicators(specs: DataFrame) -> list[CustomIndicator]:
    """Parse indicator definitions from a settings table."""
    rows = collect_bounded(specs, "indicator definitions")
    # Sort by definition, ignoring the title, so a rename cannot change the order points are summed.
    rows.sort(key=lambda row: repr(row.asDict() | {"nm_indicador": None}))
    return [
        CustomIndicator(
            name=f"custom_{index}",
            higher_is_better=row.fl_maior_melhor,
            title=row.nm_indicador,
            measure=row.nm_medida,
            status=row.nm_status and unicodedata.normalize("NFC", row.nm_status),
            days=row.num_dias,
        )
        for index, row in enumerate(rows)
    ]


def compute_custom_indicators(
    bills: DataFrame,
    indicators: Sequence[CustomIndicator],
    run_date: date,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Per document, each indicator and any further aggregates. An unknown measure gives null."""
    if not (indicators or also):
        return bills.select(DOCUMENT_COLUMN).distinct()
    bills_with_age = classify_bills(bills).withColumn(
        "age", F.datediff(F.lit(run_date), "dt_transacao")
    )
    filter_flags = {
        f"in_{indicator.name}": _build_filter(indicator) for indicator in indicators
    }
    return (
        bills_with_age.withColumns(filter_flags)
        .groupBy(DOCUMENT_COLUMN)
        .agg(*map(_build_aggregate, indicators), *also)
    )


def _build_filter(indicator: CustomIndicator) -> Column:
    condition = F.lit(True)
    if indicator.status is not None:
        condition &= equals_nfc("nm_status_cobranca", indicator.status)
    if indicator.days is not None:
        condition &= F.col("age").between(0, indicator.days - 1)
    return condition


def _build_aggregate(indicator: CustomIndicator) -> Column:
    template = MEASURE_TEMPLATES.get(indicator.measure, "first(NULL)")
    agg_expr = template.format(selected=f"FILTER (WHERE in_{indicator.name})")
    return F.expr(f"double({agg_expr}) AS {indicator.column}")


def unpivot_points(
    points: DataFrame, indicators: Sequence[CustomIndicator]
) -> DataFrame:
    """Unpivot to one row per customer and indicator, with its value and points."""
    fields = [[F.col(indicator.points)] for indicator in indicators]
    return _unpivot_indicators(points, indicators, fields, "points double")


def unpivot_ranks(
    values: DataFrame, indicators: Sequence[CustomIndicator], num_tiers: int
) -> DataFrame:
    """Unpivot to one row per customer and indicator, with its value, tier rank and tier mean."""
    fields = [
        [tiers.rank(), tiers.mean()]
        for tiers in fit_tiers(values, indicators, num_tiers)
    ]
    return _unpivot_indicators(
        values, indicators, fields, "tier_rank int, tier_mean double"
    )


def _unpivot_indicators(
    df: DataFrame,
    indicators: Sequence[CustomIndicator],
    fields: Sequence[Sequence[Column]],
    ddl: str,
) -> DataFrame:
    structs = [
        F.struct(F.lit(indicator.title), indicator.column, *extra_fields).cast(
            f"struct<nm_indicador string, value double, {ddl}>"
        )
        for indicator, extra_fields in zip(indicators, fields)
    ]
    struct_array = F.array(*structs).cast(
        f"array<struct<nm_indicador string, value double, {ddl}>>"
    )
    return df.select(DOCUMENT_COLUMN, F.inline(struct_array))


def sum_available_points(indicators: Sequence[Indicator]) -> Column:
    """Sum the indicators' points, counting missing or constant indicators as 0."""
    return F.expr(
        " + ".join(
            ["0D", *(f"coalesce({indicator.points}, 0)" for indicator in indicators)]
        )
    )


def score_on_available_points(
    points: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Return each customer's count of indicators with non-null points, total points and score."""
    used_count_expr = " + ".join(
        ["0L", *(f"int({indicator.points} IS NOT NULL)" for indicator in indicators)]
    )
    scored = scale_total(points, sum_available_points(indicators))
    return scored.selectExpr(
        DOCUMENT_COLUMN, f"{used_count_expr} AS indicators_used", TOTAL, SCORE
    )
