"""Analyses of revenue, demand, fleet utilization, data quality and the zone network."""
