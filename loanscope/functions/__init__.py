"""Row-level formulas, written as Spark SQL expression strings.

Strings are used instead of ``Column`` objects so that the same formula can run in a ``select`` and
in a saved model's ``SQLTransformer``. This prevents training-serving skew.
"""
