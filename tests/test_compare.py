"""The row comparison used by the other tests notices real differences."""

import datetime

from compare import same_rows


def test_same_rows_ignores_order_and_float_noise():
    a = [(1, 0.1 + 0.2, "x"), (2, None, "y")]
    b = [(2, None, "y"), (1, 0.3, "x")]
    assert same_rows(a, b) is None


def test_same_rows_reports_differences():
    t = datetime.datetime(2020, 1, 1)
    assert same_rows([(1, 1.0)], [(1, 1.1)]) is not None
    assert same_rows([(1, None)], [(1, 0.0)]) is not None
    assert same_rows([(1, t)], [(1, t), (1, t)]) is not None
    assert same_rows([(1000000012859, t, 2), (1000000029616, t, 2)],
                     [(1000000029616, t, 2), (1000000012859, t, 2)]) is None
