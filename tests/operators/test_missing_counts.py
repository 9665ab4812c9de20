"""Test missing-value counts on wide tables."""

import re

import numpy as np

from panelkit.operators.profile import count_missing
from tests.support import rows


def test_counts_missing_values_without_exploding_input_columns(table, capsys):
    values = np.random.default_rng(3).choice([None, 0, 7], size=(200, 14))
    names = [f"c{i:02d}" for i in range(14)]
    df = table(", ".join(f"{name} int" for name in names), *map(tuple, values))
    expected = [
        (name, position, 200, column.count(None), 200 - column.count(7))
        for position, (name, column) in enumerate(
            zip(names, values.T.tolist(), strict=True), 1
        )
    ]
    assert rows(count_missing(df)) == expected
    assert rows(count_missing(df.limit(0))) == [(*row[:2], 0, 0, 0) for row in expected]
    count_missing(df).explain()
    assert not re.search(r"Generate .*\bc\d\d#", capsys.readouterr().out)
