"""The table function that splits urls, on made-up urls."""

import pytest

from eventide.plans.weblogs import UrlParameters


@pytest.mark.parametrize(("url", "parameters"), [
    (None, []), ("", []), ("/a", []), ("/a?", [("", "")]), ("/a?q", [("q", "")]),
    ("/a?q=1=2&&Q=%20?x", [("q", "1=2"), ("", ""), ("Q", "%20?x")]),
])
def test_a_row_for_each_parameter(url, parameters):
    assert list(UrlParameters().eval(url)) == [(i, *p) for i, p in enumerate(parameters)]
