"""Nearest-neighbour search by Euclidean distance, without comparing all pairs.

Each search partitions rows into cells and compares them only within a cell. Use `exact` for low-dimensional
vectors and `approximate` for high-dimensional or sparse ones. Input rows have an integer `id`, a numeric `label`,
`features` and an optional `trial`, which restricts matches to the same trial. A search returns one row per neighbour:

    trial, id, label, neighbor_rank, neighbor_id, neighbor_label, distance

Ranks start at 1 and are ordered by distance, then by neighbour id. `predictions` converts neighbours into votes.
"""
