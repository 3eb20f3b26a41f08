"""The short-stay rental mart, assembled from the general operators.

Layers: raw snapshots (all text) -> silver (typed, one row per key) -> gold (star
schema) -> type-2 history -> market questions. Every builder is a lazy
DataFrame-to-DataFrame function; only the writers in :mod:`quartermart.plans.mart`
and the landing-area gate run actions.
"""
