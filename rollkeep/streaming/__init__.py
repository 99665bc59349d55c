"""Structured Streaming jobs that keep archives and rollups up to date.

Samples can arrive weeks late and agent clocks can run ahead, so any watermark would drop rows, and
without one the state store would grow unbounded. Jobs that are keyed by time therefore keep
their state in partitioned tables. Micro-batches are staged on arrival and merged several at a time.
"""
