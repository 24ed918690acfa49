"""Hyperparameter trial tables drawn from a search space, reproducibly.

A search space maps parameter names to distributions.  Trials are rows of
``spark.range(n)``; each parameter's value is the inverse CDF of a seeded hash
of (parameter, trial), so the same seed gives the same trials everywhere.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import seeded_uniform


@dataclass(frozen=True)
class Uniform:
    low: float
    high: float


@dataclass(frozen=True)
class LogUniform:
    low: float
    high: float


@dataclass(frozen=True)
class RandInt:
    """Integers in [low, high); the upper bound is excluded."""

    low: int
    high: int


@dataclass(frozen=True)
class Choice:
    options: tuple


@dataclass(frozen=True)
class PowerOfTwo:
    """2**e for integer e in [low_exp, high_exp]."""

    low_exp: int
    high_exp: int


def _draw(spec, u):
    if isinstance(spec, Uniform):
        return F.lit(spec.low) + u * F.lit(spec.high - spec.low)
    if isinstance(spec, LogUniform):
        lo, hi = math.log(spec.low), math.log(spec.high)
        return F.exp(F.lit(lo) + u * F.lit(hi - lo))
    if isinstance(spec, RandInt):
        return (F.lit(spec.low) + F.floor(u * F.lit(spec.high - spec.low))).cast("int")
    if isinstance(spec, Choice):
        opts = F.array(*[F.lit(o) for o in spec.options])
        return F.element_at(opts, (F.floor(u * len(spec.options)) + 1).cast("int"))
    if isinstance(spec, PowerOfTwo):
        e = F.lit(spec.low_exp) + F.floor(u * F.lit(spec.high_exp - spec.low_exp + 1))
        return F.pow(F.lit(2.0), e).cast("int")
    raise ValueError(f"unknown distribution {spec!r}")


def draw_trials(spark: SparkSession, space: dict, n: int, seed: int = 42) -> DataFrame:
    """``n`` trials with columns trial_id and one column per parameter."""
    base = spark.range(n).withColumnRenamed("id", "trial_id")
    cols = [F.col("trial_id")]
    for name, spec in space.items():
        u = seeded_uniform(F.concat(F.lit(f"{name}:"), F.col("trial_id").cast("string")), seed)
        cols.append(_draw(spec, u).alias(name))
    return base.select(*cols)
