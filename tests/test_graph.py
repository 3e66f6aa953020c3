"""Tests for host graph algorithms, including long chains and small partitions."""

from random import Random
from unittest import mock

import pytest

from flowsieve import runtime
from flowsieve.graph import exposure, risk
from flowsieve.graph.exposure import trace_exposure
from flowsieve.graph.groups import find_host_groups
from flowsieve.queries.common import read_scored, read_valid_flows
from flowsieve.queries.statements import load_statement
from flowsieve.schemas import SCORED_FLOWS
from tests.builders import (
    make_alert,
    at,
    collect_column,
    make_flow,
    frame,
    scored,
    collect_tuples,
)
from tests.comparison import assert_same_table, run_sql


def generate_shuffled_hosts(count):
    return Random(8).sample([float(number) for number in range(count)], count)


def make_edge(source, destination):
    return {"source_ip": source, "destination_ip": destination}


@pytest.mark.parametrize(("length", "piece_rows"), [(20_000, 1_000_000), (60, 1)])
def test_long_chain_forms_one_connected_component(spark, length, piece_rows):
    hosts = generate_shuffled_hosts(length)
    chain = [
        make_alert(n, **make_edge(*pair))
        for n, pair in enumerate(zip(hosts, hosts[1:]))
    ]
    disconnected_edges = [(-1.0, -1.0), (-2.0, -3.0), (-3.0, -2.0)]
    other_alerts = [
        make_alert(-n, **make_edge(*pair))
        for n, pair in enumerate(disconnected_edges, start=1)
    ]

    groups_df = find_host_groups(
        frame(spark, chain + other_alerts, SCORED_FLOWS), piece_rows
    )

    assert groups_df.count() == length + 3
    assert collect_tuples(
        groups_df.drop("host_ip").distinct(), *groups_df.columns[1:]
    ) == [
        (-3.0, 2, 2),
        (-1.0, 1, 1),
        (0.0, length, length - 1),
    ]


def test_exposure_only_propagates_forward_in_time(spark):
    flows = [
        make_flow(1, 10, **make_edge(1.0, 2.0), is_anomaly=1),
        make_flow(2, 9, **make_edge(2.0, 3.0)),
        make_flow(3, 10, **make_edge(2.0, 4.0)),
        make_flow(4, 20, **make_edge(4.0, 5.0)),
        make_flow(5, 90, **make_edge(5.0, 5.0), is_anomaly=1),
        make_flow(6, 30, **make_edge(6.0, 1.0)),
    ]
    exposed_df = trace_exposure(frame(spark, flows))
    assert collect_tuples(exposed_df, *exposed_df.columns) == [
        (1.0, at(10), True),
        (2.0, at(10), False),
        (4.0, at(10), False),
        (5.0, at(20), True),
    ]


def test_exposure_traverses_long_chain_with_identical_timestamps(spark):
    hosts = generate_shuffled_hosts(5000)
    hops = enumerate(zip(hosts, hosts[1:]))
    chain = [
        make_flow(n, **make_edge(*pair), is_anomaly=int(n == 0)) for n, pair in hops
    ]
    assert collect_column(trace_exposure(frame(spark, chain)), "host_ip") == sorted(
        hosts
    )


def test_chain_across_100_time_slices_converges_in_two_passes(spark, monkeypatch):
    follow_chains_spy = mock.Mock(wraps=exposure._follow_chains)
    monkeypatch.setattr(exposure, "_follow_chains", follow_chains_spy)
    hosts = generate_shuffled_hosts(1001)
    hops = enumerate(zip(hosts, hosts[1:]))
    chain = [
        make_flow(n, n, **make_edge(*pair), is_anomaly=int(n == 0)) for n, pair in hops
    ]
    exposed_df = trace_exposure(frame(spark, chain), piece_rows=10)
    assert collect_column(exposed_df, "exposed_at") == [at(0), *map(at, range(1000))]
    assert follow_chains_spy.call_count == 2


def test_exposure_matches_sql_with_small_time_slices(spark, sample_dir):
    exposed_df = trace_exposure(read_valid_flows(spark, sample_dir), piece_rows=20)
    assert_same_table(exposed_df, run_sql(load_statement("anomaly_spread"), sample_dir))


@pytest.mark.parametrize(
    "bound", [0, 100, 100_000], ids=["shuffled", "hosts sent", "links sent"]
)
def test_risk_matches_sql_when_skewed_sources_are_sharded(
    spark, awkward_dir, monkeypatch, bound
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", bound)
    monkeypatch.setattr(risk, "FLOWS_PER_SHARD", 25)
    ranked_df = risk.rank_hosts(read_scored(spark, awkward_dir))
    assert_same_table(ranked_df, run_sql(load_statement("host_risk_rank"), awkward_dir))


def test_initial_risk_is_uniform_without_alerts(spark):
    ranked_df = risk.rank_hosts(
        frame(spark, [scored(1, **make_edge(1.0, 2.0))], SCORED_FLOWS), steps=1
    )
    expected = [0.15 * 0.5 + 0.85 * 0.25, 0.15 * 0.5 + 0.85 * 0.75]
    assert collect_column(ranked_df, "risk", order_by="host_ip") == pytest.approx(
        expected
    )
