"""Structured Streaming jobs for the live feeds.

Reports can arrive weeks late and none may be dropped, so watermarks cannot be used, and executor state
would grow without bound. Instead, each job keeps its state in a stored table, and a micro-batch reads
only the partitions that its rows fall in. Micro-batches are ordinary DataFrames, so they also benefit from
map-side aggregation and skew-join splitting, which the stateful streaming operators lack.
"""
