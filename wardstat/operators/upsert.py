"""Latest-version merge of delivered encounter rows.

The current version of an encounter is its row with the latest ``loaded_at`` among rows
with a valid integer key (rows sharing key and ``loaded_at`` are identical). Taking the
latest is associative, commutative and idempotent, so merging batches in any grouping or
order, or merging one twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.numbers import parse_integer
from wardstat.operators.staging import DEFAULT_RULES, REASONS, assess, staged_columns

VERSION_KEY = "__version_key"
STATE_COLUMNS = [*dict.fromkeys(raw for _, raw, _, _ in presets.STAGED_LAYOUT),
                 presets.BATCH_COLUMN, presets.LOADED_AT_COLUMN]


def keyed_versions(raw: DataFrame, key: str = presets.KEY_COLUMN) -> DataFrame:
    """Rows with a valid integer key, reduced to the columns a staged version needs."""
    k = parse_integer(F.col(key), "long")
    return raw.where(k.isNotNull()).select(k.alias(VERSION_KEY), *STATE_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per key: the version with the latest ``loaded_at``.

    ``max_by`` is merged map-side before the shuffle, so a key with many versions costs
    one partial row per task.
    """
    latest = versions.groupBy(VERSION_KEY).agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.col(presets.LOADED_AT_COLUMN)).alias("__v"))
    return latest.select(VERSION_KEY, "__v.*")


def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of keyed versions into the current versions."""
    both = batch if current is None else current.unionByName(batch)
    return latest_versions(both)


def staged_current(state: DataFrame) -> DataFrame:
    """Staged rows of the current versions: typed and checked as in staging, except that a
    repeated key is not an error; batch and landing time of the version are kept."""
    assessed = assess(state.drop(VERSION_KEY), unique_key=False)
    return assessed.where(F.size(REASONS) == 0).select(
        *staged_columns(DEFAULT_RULES), presets.BATCH_COLUMN, presets.LOADED_AT_COLUMN)


def quarantined_current(state: DataFrame) -> DataFrame:
    """Current versions that fail the staging checks, with their reasons."""
    assessed = assess(state.drop(VERSION_KEY), unique_key=False)
    return assessed.where(F.size(REASONS) > 0).select(
        presets.KEY_COLUMN, presets.PATIENT_COLUMN, presets.BATCH_COLUMN, presets.LOADED_AT_COLUMN, REASONS)
