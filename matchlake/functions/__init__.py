"""Column expression builders, mostly returning SQL for ``selectExpr``, ``where`` and ``expr``.

Results are independent of the session time zone and ANSI mode.
"""
