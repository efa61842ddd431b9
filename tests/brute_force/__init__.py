"""Pure Python reference implementations of the jobs that cannot be expressed in SQL.

They operate on lists of rows, are not meant to scale, and share no code with the library, so the two can be
cross-checked.
"""
