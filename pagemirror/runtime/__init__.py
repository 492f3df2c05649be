"""Generic Spark utilities, independent of page and record logic."""
