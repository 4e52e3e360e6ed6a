"""Confidence intervals of group rates where rows belong to clusters, such as a patient's encounters.

Whole clusters are drawn with replacement, as many as there are. Clusters are spread over blocks of
bounded size: how many draws fall into each block is decided once for all blocks, which clusters they
hit is decided inside each block, and the blocks' totals are added up per draw. Together that is
exactly one draw over all clusters, though no task ever sees more than its block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import work_dir

BLOCK_CLUSTERS = 100_000
#: Samples drawn. The 2.5% point of 2,000 samples lies between the true 1% and 4% points but for one case in 10,000.
SAMPLES = 2_000
_TOTALS = "report string, group_value string, sample int, total long, positive long"


def _draw_block(seed: int):
    def draw(key: tuple, cells: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, int(key[0])])
        codes, clusters = pd.factorize(cells["cluster"], sort=True)
        groups = cells.groupby(["report", "group_value"], dropna=False, sort=False)
        group, names = groups.ngroup().to_numpy(), cells[["report", "group_value"]].drop_duplicates()
        # With each group's cells side by side, in the order of the clusters, a sample is read from front to back
        # and a group's sums are one product. They are whole numbers far below 2**53, so doubles hold them exactly.
        order = np.lexsort([codes, group])
        codes, counts = codes[order], cells[["total", "positive"]].to_numpy(dtype=float)[order]
        ends = np.cumsum(np.bincount(group, minlength=len(names)))
        parts = [(slice(a, b), counts[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
        sums = []
        for number in np.frombuffer(drawn["draws"].iloc[0], dtype=np.int64):
            times = np.bincount(rng.integers(0, len(clusters), number), minlength=len(clusters)).astype(float)[codes]
            sums.append(np.array([times[cut] @ part for cut, part in parts]).T)
        total, positive = np.array(sums).transpose(1, 2, 0).astype(np.int64)
        out = names.loc[names.index.repeat(total.shape[1])]
        return out.assign(sample=np.tile(np.arange(total.shape[1]), len(names)), total=total.ravel(), positive=positive.ravel())

    return draw


def rate_intervals(entries: DataFrame, cluster: str, target: str, seed: int = 42, samples: int = SAMPLES,
                   block_clusters: int = BLOCK_CLUSTERS) -> DataFrame:
    """(report, group_value, low, high): the middle 95% of each group's rate, in percent, over samples
    of clusters. ``entries`` has one row per encounter and group it counts in. The same rows and seed
    give the same intervals, however the rows are partitioned. No rows give no intervals."""
    spark = entries.sparkSession
    work_dir(spark)
    cells = entries.groupBy(F.col(cluster).alias("cluster"), "report", "group_value").agg(
        F.count("*").alias("total"), F.sum(F.col(target).cast("long")).alias("positive")).checkpoint(eager=True)
    clusters = cells.select("cluster").distinct().count()
    blocks = max(8, -(-clusters // block_clusters))
    cells = cells.withColumn("block", F.pmod(F.xxhash64("cluster"), F.lit(blocks)).cast("int"))
    sizes = sorted(map(tuple, cells.groupBy("block").agg(F.count_distinct("cluster")).collect()))
    shares = np.array([n for _, n in sizes], dtype=float) / max(clusters, 1)
    drawn = np.random.default_rng(seed).multinomial(clusters, shares, size=samples).T.astype(np.int64) if sizes else []
    draws = spark.createDataFrame([(b, bytearray(d.tobytes())) for (b, _), d in zip(sizes, drawn)], "block int, draws binary")
    totals = cells.groupBy("block").cogroup(draws.groupBy("block")).applyInPandas(_draw_block(seed), _TOTALS)
    rates = totals.groupBy("report", "group_value", "sample").agg(
        F.sum("total").alias("total"), F.sum("positive").alias("positive")).where("total > 0").select(
        "report", "group_value", (100 * F.col("positive") / F.col("total")).alias("rate"))
    ends = rates.groupBy("report", "group_value").agg(F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    return ends.select("report", "group_value", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
