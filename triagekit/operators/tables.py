"""Small presentation tables derived from one-row KPI results.

These are the report's printed lines and the dashboard's tables. Each takes
a one-row DataFrame and lays it out with ``inline``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.schema import TARGET_DEPARTMENTS

NO_RECORDS_LINE = "No patient records found for the last hour."

# Labels of the printed last-hour report, in print order.
REPORT_LABELS = [
    "Total arrivals (last hour)", "Discharged patients", "Admitted patients",
    "Average wait time", "Average patient age",
]

ADMITTED_LABEL = "Admitted"
DISCHARGED_LABEL = "Not Admitted / Discharged"


def two_decimals(x: Column) -> Column:
    """Text with two decimals, rounded half-even from the exact binary value
    (2.675 gives '2.67'), without grouping separators."""
    return F.call_function("format_number", x, F.lit("0.00"))


def round2(x: Column) -> Column:
    """A double rounded to two decimals the same way as ``two_decimals``."""
    return two_decimals(x).cast("double")


def report_lines(report: DataFrame, targets=None) -> DataFrame:
    """The report as labelled lines: nine rows, or one no-records row when empty."""
    targets = list(targets or TARGET_DEPARTMENTS)
    values = [
        F.col("total_arrivals").cast("string"),
        F.col("discharged").cast("string"),
        F.col("admitted").cast("string"),
        F.concat(two_decimals(F.col("avg_wait")), F.lit(" minutes")),
        F.concat(two_decimals(F.col("avg_age")), F.lit(" years")),
    ] + [F.col(t.lower().replace(" ", "_")).cast("string") for t in targets]
    labels = REPORT_LABELS + targets
    lines = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(lab).alias("label"), v.alias("value"))
        for i, (lab, v) in enumerate(zip(labels, values))
    ])
    empty = F.array(F.struct(F.lit(1).alias("position"), F.lit(NO_RECORDS_LINE).alias("label"),
                             F.lit(None).cast("string").alias("value")))
    return report.select(F.inline(F.when(F.col("has_data"), lines).otherwise(empty)))


def status_breakdown(kpis: DataFrame, admitted: str = "admitted_count",
                     discharged: str = "discharged_count") -> DataFrame:
    """Two rows: 'Admitted' and 'Not Admitted / Discharged' with their counts."""
    rows = F.array(
        F.struct(F.lit(ADMITTED_LABEL).alias("status"), F.col(admitted).cast("bigint").alias("count")),
        F.struct(F.lit(DISCHARGED_LABEL).alias("status"), F.col(discharged).cast("bigint").alias("count")),
    )
    return kpis.select(F.inline(rows))


def status_share(kpis: DataFrame, admitted: str = "admitted_count",
                 discharged: str = "discharged_count") -> DataFrame:
    """The two status rows with share = count / (admitted + discharged).

    Unclassified arrivals are not in the denominator; with no classified rows
    both shares are null.
    """
    denom = (F.col(admitted) + F.col(discharged)).cast("double")

    def row(label: str, c: str) -> Column:
        share = F.when(denom > 0, F.col(c).cast("double") / denom)
        return F.struct(F.lit(label).alias("status"), F.col(c).cast("bigint").alias("count"),
                        share.alias("share"))

    return kpis.select(F.inline(F.array(row(ADMITTED_LABEL, admitted), row(DISCHARGED_LABEL, discharged))))


def summary_table(kpis: DataFrame) -> DataFrame:
    """Five rows: arrivals, admitted, discharged (exact) and the two means rounded."""
    items = [
        ("Total Arrivals", F.col("total_patients").cast("double")),
        ("Admitted", F.col("admitted_count").cast("double")),
        ("Not Admitted / Discharged", F.col("discharged_count").cast("double")),
        ("Average Wait Time (min)", round2(F.col("avg_wait"))),
        ("Average Age", round2(F.col("avg_age"))),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), v.alias("value"))
        for i, (m, v) in enumerate(items)
    ])
    return kpis.select(F.inline(rows))


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """The dashboard's four headline tiles as labelled text."""
    items = [
        ("Total Arrivals", F.col("total_patients").cast("string")),
        ("Not Admitted / Discharged", F.col("discharged_count").cast("string")),
        ("Average Wait Time", F.concat(two_decimals(F.col("avg_wait")), F.lit(" min"))),
        ("Average Age", F.concat(two_decimals(F.col("avg_age")), F.lit(" yrs"))),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(lab).alias("label"), v.alias("value"))
        for i, (lab, v) in enumerate(items)
    ])
    return kpis.select(F.inline(rows))


__all__ = [
    "NO_RECORDS_LINE", "REPORT_LABELS", "two_decimals", "round2", "report_lines",
    "status_breakdown", "status_share", "summary_table", "kpi_tiles",
]
