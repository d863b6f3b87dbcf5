"""Spark SQL expression builders.

These take and return SQL strings. A SQL string reaches the JVM in one call, whereas the equivalent ``Column``
expression needs a dozen calls per operator. For the wide expressions used here, that adds seconds per plan.
"""
