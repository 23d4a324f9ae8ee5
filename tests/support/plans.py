"""Helpers for inspecting Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
