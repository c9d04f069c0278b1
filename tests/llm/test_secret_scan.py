"""Test secret scanning's randomness checks on known patterns. All credentials here are fake."""

import hashlib
import random

import pytest
from loanscope.llm.randomness import (
    benjamini_hochberg,
    infer_encoding,
    compute_p_values,
)

HEX_SECRET = "9f3a61c07be4d2589c1e70ab"


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbols", "0f00ff0f000fff0f0ff00f0ff0f00f0f"),
        ("runs", "08192a3b4c5d6e7f" * 2),
        ("serial_correlation", "0123456789abcdeffedcba9876543210"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert compute_p_values(token, infer_encoding(token))[test] < 1e-4


def test_benjamini_hochberg_steps_up_and_applies_weights():
    assert benjamini_hochberg([0.03, 0.02, 0.9], [1, 1, 1], 0.05) == [True, True, False]
    assert benjamini_hochberg([0.03, 0.02, 0.9], [0.5, 1, 1], 0.05) == [
        False,
        False,
        False,
    ]
