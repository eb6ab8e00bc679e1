"""Scalar expressions. All are native Spark expressions and are safe in ANSI mode."""
