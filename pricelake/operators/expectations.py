"""Data-quality rules: named row predicates that drop rows or stop a load.

A rule holds when its predicate is TRUE; FALSE and NULL both break it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ExpectationFailed(RuntimeError):
    """Raised when a rule whose action is 'fail' is broken."""


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: Column
    action: str  # "drop" or "fail"

    def holds(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))

    def broken(self) -> Column:
        return ~self.holds()


def expect_or_drop(df: DataFrame, rule: Expectation) -> DataFrame:
    """Keep only rows for which the rule holds."""
    return df.where(rule.holds())


def violations(df: DataFrame, rule: Expectation) -> DataFrame:
    """The rows that break a rule."""
    return df.where(rule.broken())


def count_violations(df: DataFrame, rule: Expectation) -> Column:
    """Aggregate expression counting rows that break the rule."""
    return F.count_if(rule.broken())


def expect_or_fail(df: DataFrame, rule: Expectation) -> DataFrame:
    """Rows of ``df``, failing the query that evaluates them when any row breaks the rule.

    The check sits in a filter, not a projection, so it runs even when the
    checked column is pruned (for example under ``count()``).
    """
    msg = F.lit(f"expectation {rule.name} failed")
    return df.where(F.assert_true(rule.holds(), msg).isNull())


def ensure(df: DataFrame, rule: Expectation) -> None:
    """Validate eagerly: raise :class:`ExpectationFailed` naming the rule when any row breaks it.

    One distributed pass; only a count reaches the driver. Used before publishing
    so a failed check leaves published tables unchanged.
    """
    bad = df.where(rule.broken()).limit(1).count()
    if bad:
        raise ExpectationFailed(f"expectation {rule.name} failed")
