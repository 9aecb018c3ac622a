"""Clickstream conversion analytics on Spark.

The package cleans raw shop event logs, cuts them into inactivity sessions,
turns each session into a START/DROP-bounded path of funnel states and fits
absorbing Markov chains: the chance of ending in a purchase or a drop, and the
expected steps and seconds to get there, for the whole site, for behavioural
segments, for categories and for individual items.

Every operator is a function from DataFrames to DataFrames; all chains of one
kind (global, per segment, per item, ...) are fitted together by grouping on a
chain key, never by looping over groups on the driver.
"""

from funnelchain.config import FunnelConfig

__all__ = ["FunnelConfig"]
