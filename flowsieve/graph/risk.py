"""Ranking hosts by letting the risk of alerting sources flow along their traffic.

This is personalised PageRank. Hosts that send nothing return their risk to the priors, which would
normally need a global sum, and so a separate job, after every step. But that risk takes the same
paths as the priors did. So only the priors are pushed along the links, giving one wave for each
step, and the result is a weighted sum of the waves whose weights follow from the waves' totals.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_alert
from flowsieve.runtime import Saved, broadcast_if_small, checkpoint

# The links of a source are dealt out to shards of about this many flows, so no join has a hot key.
FLOWS_PER_SHARD = 1_000_000

# Steps in one job. They share one shuffle or broadcast of the links.
STEPS_PER_JOB = 4


def rank_hosts(scored: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Each host's number of alerts, and its share of all risk after exactly `steps` steps."""
    pairs = checkpoint(
        scored.groupBy("source_ip", "destination_ip").agg(
            F.count("*").alias("flows"), F.count_if(is_alert()).alias("alerts")
        )
    ).frame
    hosts = checkpoint(
        pairs.selectExpr(
            "stack(2, source_ip, flows, alerts, destination_ip, 0L, 0L) AS (host_ip, flows, alerts)"
        )
        .groupBy("host_ip")
        .agg(F.sum("flows").alias("flows_sent"), F.sum("alerts").alias("alert_count"))
        .withColumn("shards", F.expr(f"int(flows_sent DIV {FLOWS_PER_SHARD}) + 1"))
    )
    waves = _compute_walk_distributions(
        hosts, _build_weighted_edges(pairs, hosts), steps
    )

    totals = dict(waves.groupBy("step").agg(F.sum("mass")).collect())
    weights = _compute_step_weights(
        np.array([totals.get(step, 0.0) for step in range(steps + 1)]), damping
    )
    risk = F.sum(F.col("mass") * F.lit(weights.tolist())[F.col("step")])
    return (
        hosts.frame.join(
            waves.groupBy("host_ip").agg(risk.alias("risk")), "host_ip", "left"
        )
        .select("host_ip", "alert_count", "risk")
        .fillna(0.0, ["risk"])
    )


def _compute_priors(hosts: Saved) -> DataFrame:
    """Wave 0: each host's share of all alerts, or an equal share when there are none."""
    alerts = hosts.frame.agg(F.sum("alert_count")).first()[0]
    share = F.col("alert_count") / alerts if alerts else F.lit(1 / max(hosts.rows, 1))
    priors = hosts.frame.select(
        "host_ip", "shards", share.alias("mass"), F.lit(0).alias("step")
    )
    return priors.where("mass > 0")


def _build_weighted_edges(pairs: DataFrame, hosts: Saved) -> Saved:
    """For each sending host and shard, its destinations and the share of its flows to each."""
    senders = hosts.lookup.selectExpr("host_ip AS source_ip", "flows_sent", "shards")
    receivers = hosts.lookup.selectExpr(
        "host_ip AS destination_ip", "shards AS destination_shards"
    )
    return checkpoint(
        pairs.join(senders, "source_ip")
        .join(receivers, "destination_ip")
        .selectExpr(
            "source_ip AS host_ip",
            "pmod(hash(destination_ip), shards) AS shard",
            "destination_ip",
            "destination_shards",
            "flows / flows_sent AS share",
        )
    )


def _compute_walk_distributions(hosts: Saved, links: Saved, steps: int) -> DataFrame:
    """Where the priors' mass is after 0, 1, ... `steps` moves along the links."""
    wave = _compute_priors(hosts)
    stored = [wave]
    for first in range(1, steps + 1, STEPS_PER_JOB):
        last = min(first + STEPS_PER_JOB - 1, steps)
        planned = []
        for step in range(first, last + 1):
            wave = _propagate_mass(wave, links, hosts.rows).withColumn(
                "step", F.lit(step)
            )
            planned.append(wave)
        stored.append(checkpoint(reduce(DataFrame.union, planned)).frame)
        wave = stored[-1].where(F.col("step") == last)
    return reduce(DataFrame.union, stored)


def _propagate_mass(wave: DataFrame, links: Saved, host_count: int) -> DataFrame:
    """One step. The links are shuffled only if neither they nor the hosts can be broadcast."""
    senders = wave.selectExpr(
        "host_ip", "mass", "explode(sequence(0, shards - 1)) AS shard"
    )
    if links.is_small:
        sent = senders.join(links.lookup, ["host_ip", "shard"])
    else:
        sent = links.frame.join(
            broadcast_if_small(senders, host_count), ["host_ip", "shard"]
        )
    return sent.groupBy(F.expr("destination_ip AS host_ip")).agg(
        F.expr("max(destination_shards) AS shards"), F.expr("sum(mass * share) AS mass")
    )


def _compute_step_weights(totals: np.ndarray, damping: float) -> np.ndarray:
    """How much of each wave the risk holds after the last step.

    A step moves every wave on by one. The mass that a wave loses in hosts that send nothing starts
    again as wave 0, together with the share that always returns to the priors.
    """
    lost = -np.diff(totals)
    weights = np.ones(1)
    while len(weights) < len(totals):
        restarted = 1 - damping + damping * weights @ lost[: len(weights)]
        weights = np.concatenate([[restarted], damping * weights])
    return weights
