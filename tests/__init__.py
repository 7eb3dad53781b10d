"""Test suite for latewing."""

import pytest

pytest.register_assert_rewrite("tests.support")
