"""Test data and pure Python reference implementations that share no code with the library."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
