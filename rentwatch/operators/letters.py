"""The periodic market letter: supply, turnover and rent level against the period before, in Markdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.operators.availability import period_report, period_start

# Characters that some reader takes for the end of a line.
LINE_ENDS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029"


def markdown_text(text: Column) -> Column:
    """``text`` as it reads in a table cell: no character of it ends the cell, the line or starts markup."""
    text = F.regexp_replace(text, r"([\\`*_\[\]<>|&~])", r"\\$1")
    for c in LINE_ENDS:
        text = F.replace(text, F.lit(c), F.lit(f"&#{ord(c)};"))
    return text


def turnover(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Units per period, and how many of them are new or gone since the period before.

    ``periods`` has ``period_start`` and the next period with rows as ``period_after``.
    """
    units = history.select("period_start", "apartment", "unit").distinct().withColumn("now", F.lit(1))
    before = units.join(periods.where("period_after is not null"), "period_start")
    before = before.select(F.col("period_after").alias("period_start"), "apartment", "unit", F.lit(1).alias("before"))
    return (
        units.join(before, ["period_start", "apartment", "unit"], "full")
        .groupBy("period_start")
        .agg(
            F.count("now").alias("n_units"),
            F.count_if(F.col("before").isNull()).alias("n_new"),
            F.count_if(F.col("now").isNull()).alias("n_gone"),
        )
    )


def market_letters(history: DataFrame, period: str = "week") -> DataFrame:
    """One letter per period with rows, with the figures that it states.

    ``n_new`` and ``n_gone`` compare the units with those of the latest earlier period with rows, and
    ``median_change`` the median rents; all three are null where there is nothing to compare with.
    ``body`` tabulates the buildings by name.
    """
    history = history.withColumn("period_start", period_start(period))
    # One row per period: small enough for one task at any size of the history.
    in_order = Window.orderBy("period_start")
    rents = history.groupBy("period_start").agg(F.median("rent").alias("median_rent"))
    rents = rents.withColumns(
        {
            "median_change": F.col("median_rent") - F.lag("median_rent").over(in_order),
            "period_before": F.lag("period_start").over(in_order),
            "period_after": F.lead("period_start").over(in_order),
        }
    )

    def money(amount: str) -> Column:
        return F.when(F.col(amount).isNull(), "n/a").otherwise(F.format_string("%.2f", amount))

    name = markdown_text(F.col("apartment"))
    line = F.concat(F.lit("| "), name, F.format_string(" | %d | ", "n_distinct_units"), money("median_rent"), F.lit(" |"))
    buildings = period_report(history, period).groupBy("period_start")
    # A period's letter holds a line for each building, and no more than that is gathered here.
    buildings = buildings.agg(
        F.count(F.lit(1)).alias("n_buildings"), F.array_sort(F.collect_list(F.struct("apartment", line.alias("line")))).alias("lines")
    )
    figures = turnover(history, rents.select("period_start", "period_after"))
    letters = rents.join(figures, "period_start").join(buildings, "period_start")
    first = F.col("period_before").isNull()
    letters = letters.withColumns({c: F.when(~first, F.col(c)) for c in ("n_new", "n_gone")})

    change = F.when(F.col("median_change").isNotNull(), F.format_string(" (%+.2f against the period before)", "median_change"))
    start, before = (F.col(c).cast("string") for c in ("period_start", "period_before"))
    moved = F.format_string("Since the period from %s, %d units are new and %d are gone.", before, "n_new", "n_gone")
    body = F.concat_ws(
        "\n",
        F.format_string(f"# Rental market, {period} from %s\n", start),
        F.format_string("%d buildings listed %d units.", "n_buildings", "n_units"),
        F.when(~first, moved),
        F.concat(F.lit("Median rent: "), money("median_rent"), F.coalesce(change, F.lit("")), F.lit(".\n")),
        F.lit("| Building | Units | Median rent |\n| --- | ---: | ---: |"),
        F.array_join("lines.line", "\n"),
    )
    return letters.select(
        "period_start", "n_buildings", "n_units", "n_new", "n_gone", "median_rent", "median_change", body.alias("body")
    )
