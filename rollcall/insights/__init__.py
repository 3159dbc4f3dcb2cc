"""Analyses that explain and extend the monthly report: growth, engagement, stays and networks.

Window functions here run on data pre-aggregated by day, week or month, so partition size is bounded
by the number of periods, regardless of how many rows a center or user has.
"""
