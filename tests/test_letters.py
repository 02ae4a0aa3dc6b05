"""Market letters state the figures that plain code finds, and hold any building name in their table."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path
from statistics import median

from pyspark.sql import functions as F

from rentwatch.operators.letters import market_letters, markdown_text
from rentwatch.plans import analytics
from rentwatch.sources.tables import read_history


def test_letters_state_the_figures_of_each_week(spark, odd_dir, scratch):
    weeks: dict[dt.date, list] = {}
    for r in read_history(spark, odd_dir).select("apartment", "unit", "rent", "retrieved_date").collect():
        weeks.setdefault(r.retrieved_date - dt.timedelta(days=r.retrieved_date.weekday()), []).append(r)
    got = {r.period_start: r for r in analytics.market_letters(spark, odd_dir, out_dir=scratch).collect()}
    assert got.keys() == weeks.keys()
    before = None
    for week in sorted(weeks):
        letter = got[week]
        units = {(r.apartment, r.unit) for r in weeks[week]}
        buildings = {r.apartment for r in weeks[week]}
        middle = median(r.rent for r in weeks[week] if r.rent is not None)
        moved = (len(units - before[0]), len(before[0] - units), middle - before[1]) if before else (None, None, None)
        assert (letter.n_buildings, letter.n_units, letter.median_rent) == (len(buildings), len(units), middle)
        assert (letter.n_new, letter.n_gone, letter.median_change) == moved
        assert len(re.findall(r"(?m)^\| .* \| \d+ \| \S+ \|$", letter.body)) == len(buildings)
        assert str(week) in letter.body and f"{middle:.2f}" in letter.body
        (file,) = Path(scratch, f"period_start={week}").glob("*.txt")
        assert file.read_text(encoding="utf-8") == letter.body + "\n"
        before = units, middle


def test_names_cannot_break_the_table(spark, odd_dir):
    name = "A|B\\ *c*\nd\u2028e"
    assert spark.range(1).select(markdown_text(F.lit(name))).first()[0] == r"A\|B\\ \*c\*&#10;d&#8232;e"
    history = read_history(spark, odd_dir).withColumn("apartment", F.lit(name))
    for letter in market_letters(history.withColumn("rent", F.lit(None).cast("double")), "month").collect():
        assert letter.median_rent is None and letter.median_change is None
        assert letter.body.splitlines()[-1].startswith("| A") and letter.body.endswith(" | n/a |")
    assert market_letters(history.limit(0)).count() == 0
