"""Provides a local Spark session shared by all tests."""

import pytest

from tests.sessions import build_local_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("spark"))
