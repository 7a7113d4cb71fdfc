"""Spark-native power-system scenario analytics.

The package turns raw meter feeds, forecasts, plant registers and cost sheets
into the prepared inputs of a capacity-expansion study (representative weeks,
capacity factors, cost trajectories, fleet capacity, reserve rates), and then
dispatches, costs and audits candidate capacity plans across whole scenario
grids.  Every operator is a function from DataFrames to DataFrames, so a whole
study compiles into Spark plans that Catalyst optimises and executors run.
"""

__all__ = ["domain"]
