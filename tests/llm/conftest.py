import pytest

from tests.support import create_large_input_session, read_table_rows


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session with broadcast joins and partition coalescing disabled."""
    return create_large_input_session(spark)


@pytest.fixture(scope="session")
def texts(small_data):
    return dict(read_table_rows(small_data, "documents", ["doc_id", "text"]))
