"""Raw CSV exports against a reader that goes letter by letter, and the marts over all history."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from starmart.jobs import files, marts
from starmart.jobs.sql import statement
from starmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, duckdb_rows

WHOLE = {"city_id", "customer_id", "item_id", "quantity", "action_id", "category_id", "geo_id", "sales_qty"}


def cells_of(line):
    """The cells of a line, or None if a quote stays open."""
    cells, at = [], 0
    while True:
        cell = ""
        if line[at : at + 1] == '"':
            at += 1
            while line[at : at + 1] != '"' or line[at : at + 2] == '""':
                if at >= len(line):
                    return None
                at += line[at] == '"'
                cell += line[at]
                at += 1
            at += 1
        while at < len(line) and line[at] != ",":
            cell += line[at]
            at += 1
        cells.append(cell)
        if at == len(line):
            return cells
        at += 1


def fits(name, cell):
    cell = cell.strip(" ")
    if name in WHOLE:
        return bool(re.fullmatch("[+-]?[0-9]+", cell)) and -(2**63) <= int(cell) < 2**63
    if name in ("payment_amount", "sales_amt"):
        return bool(re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]{1,2})?", cell))
    shape = {"date_time": "%Y-%m-%d %H:%M:%S", "date_id": "%Y-%m-%d"}.get(name)
    try:
        return not shape or dt.datetime.strptime(cell, shape).strftime(shape) == cell
    except ValueError:
        return False


@pytest.mark.parametrize("name", ["restate_sales_fact", "item_dim_history"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(marts, name)(spark, root), *duckdb_rows(root, statement(name)))


def test_restated_fact_is_replaced(spark, sf0001, tmp_path):
    lines = marts.restate_sales_fact(spark, sf0001, str(tmp_path)).count()
    marts.restate_sales_fact(spark, sf0001, str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).mart("f_sales").count() == lines
