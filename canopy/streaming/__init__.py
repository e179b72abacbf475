"""Structured Streaming jobs: each keeps its state on shared storage and survives restarts.

Every job reads files with a declared schema, processes each micro-batch with
the same DataFrame operators as the batch jobs, and commits its outputs per
micro-batch so that a batch replayed after a restart changes nothing.
"""
