import pytest

from candlemill.plans.catalog import discover_queries
from candlemill.schemas import INPUT_SCHEMAS
from tests.support import append_input_file

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        append_input_file(folder, table_name, [])
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_inputs(spark, empty_folder, name):
    assert QUERIES[name](spark, str(empty_folder)).collect() == []
