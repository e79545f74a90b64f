"""Divide a number of fetches among pages so that the copies that matter stay fresh.

A page that changes c times in a period and is fetched f times is fresh for the
share (f / c) * (1 - exp(-c / f)) of it. In the best plan one more fetch is worth the
same on every page that gets any. With u = c / f, that worth is
value / c * (1 - (1 + u) * exp(-u)), so u depends only on value / c. Pages are put in
classes by that ratio, and one u for each class is found from the classes' sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rounds import stored

#: Width of a class in ln(value / changes). The plan's value falls short by about its square.
WIDTH = 0.002


def changes_per_fetch(worth: np.ndarray) -> np.ndarray:
    """u with 1 - (1 + u) * exp(-u) = worth, and infinity where worth is 1 or more."""
    low, high = np.full(len(worth), -40.0), np.full(len(worth), 7.0)  # ln(u)
    for _ in range(60):
        middle = (low + high) / 2
        u = np.exp(middle)
        # Small u need the series, as the difference would lose all digits.
        more = np.where(u < 1e-4, u * u / 2 - u**3 / 3, -np.expm1(-u) - u * np.exp(-u)) < worth
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return np.where(worth < 1, np.exp(high), np.inf)


def _class_plan(ratios: np.ndarray, changes: np.ndarray, fetches: float) -> np.ndarray:
    """Fetches for each change in every class, ``fetches`` in all."""
    low, high = np.log(ratios.min()) - 80, np.log(ratios.max())  # ln of what the last fetch is worth
    for _ in range(80):
        middle = (low + high) / 2
        used = (changes / changes_per_fetch(np.exp(middle) / ratios)).sum()
        low, high = (middle, high) if used > fetches else (low, middle)
    plan = 1 / changes_per_fetch(np.exp(high) / ratios)
    used = (changes * plan).sum()
    return plan * (fetches / used) if used else plan


def plan_fetches(pages: DataFrame, fetches: float, width: float = WIDTH) -> DataFrame:
    """``pages`` (changes above 0, value) with planned_fetches, which sum to ``fetches``.

    Pages whose value is null or not above 0 get none. The driver sees one row for
    each class: some ten thousand if values span ten orders of magnitude, however
    many pages there are.
    """
    pages = stored(pages.withColumn("class", F.when(F.col("value") > 0, F.round(F.ln(F.col("value") / F.col("changes")) / width).cast("long"))), "linkrank-recrawl")
    classes = pages.where("class is not null").groupBy("class").agg(F.sum("changes").cast("double").alias("changes")).collect()
    plan = []
    if classes and fetches > 0:
        numbers = np.array([c["class"] for c in classes])
        rates = _class_plan(np.exp(numbers * width), np.array([c["changes"] for c in classes]), float(fetches))
        plan = list(zip(numbers.tolist(), rates.tolist()))
    rates = pages.sparkSession.createDataFrame(plan, "class long, rate double")
    planned = F.coalesce(F.col("changes") * F.col("rate"), F.lit(0.0))
    return pages.join(F.broadcast(rates), "class", "left").withColumn("planned_fetches", planned).drop("class", "rate")
