"""Tests for p-values against closed-form results and numerical integration."""

import math

import pytest

from panelkit.functions.tails import normal_p_value, student_p_value
from tests.brute_force import student_t_p_value
from tests.support import values


def test_normal_p_value(table):
    actual = values(
        table("z double", 0.0, -1.959963984540054, 7.0, None), normal_p_value("z")
    )
    assert actual == [1, pytest.approx(0.05), 0, None]


def test_student_p_value_matches_numerical_integration(table):
    cases = [(t, dof) for t in (0.0, 0.3, -2.5, 5.5) for dof in (1, 2, 7, 300, 50_000)]
    actual = values(table("t double, n long", *cases), student_p_value("t", "n"))
    assert actual == pytest.approx(
        [student_t_p_value(*case) for case in cases], rel=1e-6
    )


def test_student_p_value_edge_cases(table):
    df = table(
        "t double, n long", (2.0, 10**12), (2.0, 10**7), (1e200, 3), (2.0, 0), (None, 5)
    )
    normal_limit = pytest.approx(math.erfc(math.sqrt(2)), rel=1e-5)
    assert values(df, student_p_value("t", "n")) == [
        normal_limit,
        normal_limit,
        0,
        None,
        None,
    ]
