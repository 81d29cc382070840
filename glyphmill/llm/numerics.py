"""Numeric utilities shared by several operators."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, shiftrightunsigned, xxhash64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def array_literal(values: np.ndarray) -> Column:
    """Build a constant integer array. Spark parses it once, whereas ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(values.tolist())), "array<bigint>")


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
