"""Test suite for feedlake."""

import pytest

pytest.register_assert_rewrite("tests.support")
