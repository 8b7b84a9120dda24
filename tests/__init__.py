"""Test suite for cobasket."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
