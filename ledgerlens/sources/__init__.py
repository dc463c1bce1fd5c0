"""Declared schemas, raw readers, landing and partition publishing."""
