"""Tests for connected borrower groups on chain and star graphs. All loan data is synthetic."""

import random

from riskloom.operators.components import connected_components
from riskloom.plans.exposure import connected_borrower_groups
from tests.support import write_table


def groups(spark, data_dir, loans, balances):
    loan_cols = ("sk_id_bureau", "sk_id_curr", "amt_credit_sum_debt")
    balance_cols = ("sk_id_bureau", "months_balance", "status")
    write_table(
        data_dir, "bureau", [dict(zip(loan_cols, row, strict=True)) for row in loans]
    )
    write_table(
        data_dir,
        "bureau_balance",
        [dict(zip(balance_cols, r, strict=True)) for r in balances],
    )
    return sorted(connected_borrower_groups(spark, str(data_dir)).collect())


def test_debt_is_deduplicated_and_indirect_exposure_excludes_own_loans(spark, tmp_path):
    loans = [
        (10, 1, 5.0),
        (10, 2, 7.0),
        (10, 2, 7.0),
        (11, 2, None),
        (11, 3, float("nan")),
    ]
    loans += [(12, 3, -2.0), (13, 4, None)]
    balances = [
        (10, -1, "4"),
        (11, None, "C"),
        (12, -12, "1"),
        (12, -13, "5"),
        (13, 0, "3"),
    ]
    assert groups(spark, tmp_path, loans, balances) == [
        (1, 1, 3, 3, 5.0, 1),
        (2, 1, 3, 3, 5.0, 1),
        (3, 1, 3, 3, 5.0, 4),
        (4, 4, 1, 1, 0.0, None),
    ]


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert groups(spark, tmp_path, [], []) == []


def test_long_chain_and_star_graphs_each_form_one_component(spark, at_scale):
    chain = random.Random(2).sample(range(100, 140), 40)
    chain_edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    star_edges = spark.range(1001, 9000).selectExpr("id", "if(id % 2 = 0, 1000, 9001)")
    roots = dict(connected_components(chain_edges.union(star_edges)).collect())
    expected = {node: 1000 + node % 2 for node in [*range(1002, 9000), 9001]}
    assert roots == expected | dict.fromkeys(range(101, 140), 100)
